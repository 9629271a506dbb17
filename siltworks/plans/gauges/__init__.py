"""Jobs that match simulation runs to the sensors of the laboratory rigs."""
