SELECT * FROM street_states WHERE estat IS NULL OR trim(estat) = '' OR estat = 'NA'
