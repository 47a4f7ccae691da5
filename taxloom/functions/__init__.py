"""Row-level expressions for number parsing, CSV field splitting and amount digests."""
