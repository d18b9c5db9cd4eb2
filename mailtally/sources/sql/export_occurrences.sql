SELECT * FROM ${occurrences_by_dimension}
