"""Order history. An order is resent whenever it changes, and these modules track the resulting versions."""
