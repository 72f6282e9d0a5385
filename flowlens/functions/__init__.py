"""Column functions: time, transfer-type routes, signals and spectra."""
