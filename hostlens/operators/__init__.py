"""DataFrame -> DataFrame operators: cleaning, refresh, fingerprinting,
findings, coverage, web-result cleaning, search, merge, imports, history,
exposure roll-ups and scanner-document analytics."""
