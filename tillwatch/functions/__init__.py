"""Column expressions: time, geography, money, risk tiers, sampling and the two event encodings."""
