"""Jobs that read a data folder and compose the operators into answers."""
