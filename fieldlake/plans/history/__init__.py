"""Track changes to submissions between consecutive exports of a round."""
