"""Building and publishing the exposure and outcome marts."""
