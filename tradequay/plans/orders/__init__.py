"""Orders, order lines and the order operation log for the first-party site and merchants' drop-ship stores."""
