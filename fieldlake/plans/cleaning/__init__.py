"""Jobs that report the results of cleaning, recoding, casting, decoding and linking raw values."""
