"""Query plans over the banking tables: marts, flows, data quality, feeds, network and models."""
