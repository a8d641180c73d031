"""Statistical experiment readouts that inform the ship decision."""
