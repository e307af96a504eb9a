"""Storage, scoring and training of LSTM forecasters on DataFrames of sliding windows."""
