"""Outputs: the keyed user table, reject and metrics tables, the topic, landings and exports."""
