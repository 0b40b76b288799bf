"""Report, check, finding and restatement operators over DataFrames."""
