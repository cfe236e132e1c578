SELECT * FROM run_pairs SEMI JOIN served_predictions USING (src_ord)
