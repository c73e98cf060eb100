"""DataFrame -> DataFrame operators: features, flows, data sets, models, metrics,
authentication, events and the blocklist."""
