SELECT * FROM ${address_counts} WHERE occurrences > 1
