"""Operations for preparing text corpora: scans, de-duplication, sharding, packing, tokenising, search."""
