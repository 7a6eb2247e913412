"""A preview of changed masks lists exactly the cells in which two builds of the mart differ."""

from __future__ import annotations

from ledgermarts import jobs
from ledgermarts.plans.previews import changed_masks


def test_changes_without_effect_give_no_rows(spark, odd_dir):
    kept = jobs._masks(spark, odd_dir).filter("list_num = 2").first().mask_string
    assert jobs.mask_change_preview(spark, odd_dir, [(2, kept)], [(1, "%no such mask%")]).collect() == []
