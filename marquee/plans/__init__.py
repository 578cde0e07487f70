"""Jobs over a data location, one per catalog question or load step."""
