"""Jobs that replay historical data in batches (deliveries) to show how the streams handle restarts and late data."""
