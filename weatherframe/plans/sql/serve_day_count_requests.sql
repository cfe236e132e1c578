SELECT * EXCLUDE (given_as) FROM history_answers WHERE given_as = 'counts'
