"""DataFrame-to-DataFrame steps of the trade, inventory and geometry jobs."""
