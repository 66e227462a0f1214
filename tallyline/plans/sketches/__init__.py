"""Fast estimates from fixed-size sketches, for sizing jobs before running them."""
