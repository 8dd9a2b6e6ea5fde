"""Job entry points. Each job reads its input paths, writes its results and reports counts."""
