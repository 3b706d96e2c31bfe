"""Writers: keyed tables, the rate topic, history and feed folders."""
