WITH agg AS (SELECT [{'a': 0, 'b': 1, 'c': CASE WHEN regr_sxx(features[2], features[1]) * regr_syy(features[2], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[2], features[1]) / sqrt(regr_sxx(features[2], features[1]) * regr_syy(features[2], features[1])))) END}, {'a': 0, 'b': 2, 'c': CASE WHEN regr_sxx(features[3], features[1]) * regr_syy(features[3], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[3], features[1]) / sqrt(regr_sxx(features[3], features[1]) * regr_syy(features[3], features[1])))) END}, {'a': 0, 'b': 3, 'c': CASE WHEN regr_sxx(features[4], features[1]) * regr_syy(features[4], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[4], features[1]) / sqrt(regr_sxx(features[4], features[1]) * regr_syy(features[4], features[1])))) END}, {'a': 0, 'b': 4, 'c': CASE WHEN regr_sxx(features[5], features[1]) * regr_syy(features[5], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[5], features[1]) / sqrt(regr_sxx(features[5], features[1]) * regr_syy(features[5], features[1])))) END}, {'a': 0, 'b': 5, 'c': CASE WHEN regr_sxx(features[6], features[1]) * regr_syy(features[6], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[6], features[1]) / sqrt(regr_sxx(features[6], features[1]) * regr_syy(features[6], features[1])))) END}, {'a': 0, 'b': 6, 'c': CASE WHEN regr_sxx(features[7], features[1]) * regr_syy(features[7], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[7], features[1]) / sqrt(regr_sxx(features[7], features[1]) * regr_syy(features[7], features[1])))) END}, {'a': 0, 'b': 7, 'c': CASE WHEN regr_sxx(features[8], features[1]) * regr_syy(features[8], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[8], features[1]) / sqrt(regr_sxx(features[8], features[1]) * regr_syy(features[8], features[1])))) END}, {'a': 0, 'b': 8, 'c': CASE WHEN regr_sxx(features[9], features[1]) * regr_syy(features[9], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[9], features[1]) / sqrt(regr_sxx(features[9], features[1]) * regr_syy(features[9], features[1])))) END}, {'a': 0, 'b': 9, 'c': CASE WHEN regr_sxx(features[10], features[1]) * regr_syy(features[10], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[10], features[1]) / sqrt(regr_sxx(features[10], features[1]) * regr_syy(features[10], features[1])))) END}, {'a': 0, 'b': 10, 'c': CASE WHEN regr_sxx(features[11], features[1]) * regr_syy(features[11], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[11], features[1]) / sqrt(regr_sxx(features[11], features[1]) * regr_syy(features[11], features[1])))) END}, {'a': 0, 'b': 11, 'c': CASE WHEN regr_sxx(features[12], features[1]) * regr_syy(features[12], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[12], features[1]) / sqrt(regr_sxx(features[12], features[1]) * regr_syy(features[12], features[1])))) END}, {'a': 0, 'b': 12, 'c': CASE WHEN regr_sxx(features[13], features[1]) * regr_syy(features[13], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[13], features[1]) / sqrt(regr_sxx(features[13], features[1]) * regr_syy(features[13], features[1])))) END}, {'a': 0, 'b': 13, 'c': CASE WHEN regr_sxx(features[14], features[1]) * regr_syy(features[14], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[14], features[1]) / sqrt(regr_sxx(features[14], features[1]) * regr_syy(features[14], features[1])))) END}, {'a': 0, 'b': 14, 'c': CASE WHEN regr_sxx(features[15], features[1]) * regr_syy(features[15], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[15], features[1]) / sqrt(regr_sxx(features[15], features[1]) * regr_syy(features[15], features[1])))) END}, {'a': 0, 'b': 15, 'c': CASE WHEN regr_sxx(features[16], features[1]) * regr_syy(features[16], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[16], features[1]) / sqrt(regr_sxx(features[16], features[1]) * regr_syy(features[16], features[1])))) END}, {'a': 0, 'b': 16, 'c': CASE WHEN regr_sxx(features[17], features[1]) * regr_syy(features[17], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[17], features[1]) / sqrt(regr_sxx(features[17], features[1]) * regr_syy(features[17], features[1])))) END}, {'a': 0, 'b': 17, 'c': CASE WHEN regr_sxx(features[18], features[1]) * regr_syy(features[18], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[18], features[1]) / sqrt(regr_sxx(features[18], features[1]) * regr_syy(features[18], features[1])))) END}, {'a': 0, 'b': 18, 'c': CASE WHEN regr_sxx(features[19], features[1]) * regr_syy(features[19], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[19], features[1]) / sqrt(regr_sxx(features[19], features[1]) * regr_syy(features[19], features[1])))) END}, {'a': 0, 'b': 19, 'c': CASE WHEN regr_sxx(features[20], features[1]) * regr_syy(features[20], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[20], features[1]) / sqrt(regr_sxx(features[20], features[1]) * regr_syy(features[20], features[1])))) END}, {'a': 0, 'b': 20, 'c': CASE WHEN regr_sxx(features[21], features[1]) * regr_syy(features[21], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[21], features[1]) / sqrt(regr_sxx(features[21], features[1]) * regr_syy(features[21], features[1])))) END}, {'a': 0, 'b': 21, 'c': CASE WHEN regr_sxx(features[22], features[1]) * regr_syy(features[22], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[22], features[1]) / sqrt(regr_sxx(features[22], features[1]) * regr_syy(features[22], features[1])))) END}, {'a': 0, 'b': 22, 'c': CASE WHEN regr_sxx(features[23], features[1]) * regr_syy(features[23], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[23], features[1]) / sqrt(regr_sxx(features[23], features[1]) * regr_syy(features[23], features[1])))) END}, {'a': 0, 'b': 23, 'c': CASE WHEN regr_sxx(features[24], features[1]) * regr_syy(features[24], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[24], features[1]) / sqrt(regr_sxx(features[24], features[1]) * regr_syy(features[24], features[1])))) END}, {'a': 0, 'b': 24, 'c': CASE WHEN regr_sxx(features[25], features[1]) * regr_syy(features[25], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[25], features[1]) / sqrt(regr_sxx(features[25], features[1]) * regr_syy(features[25], features[1])))) END}, {'a': 0, 'b': 25, 'c': CASE WHEN regr_sxx(features[26], features[1]) * regr_syy(features[26], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[26], features[1]) / sqrt(regr_sxx(features[26], features[1]) * regr_syy(features[26], features[1])))) END}, {'a': 0, 'b': 26, 'c': CASE WHEN regr_sxx(features[27], features[1]) * regr_syy(features[27], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[27], features[1]) / sqrt(regr_sxx(features[27], features[1]) * regr_syy(features[27], features[1])))) END}, {'a': 0, 'b': 27, 'c': CASE WHEN regr_sxx(features[28], features[1]) * regr_syy(features[28], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[28], features[1]) / sqrt(regr_sxx(features[28], features[1]) * regr_syy(features[28], features[1])))) END}, {'a': 0, 'b': 28, 'c': CASE WHEN regr_sxx(features[29], features[1]) * regr_syy(features[29], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[29], features[1]) / sqrt(regr_sxx(features[29], features[1]) * regr_syy(features[29], features[1])))) END}, {'a': 0, 'b': 29, 'c': CASE WHEN regr_sxx(features[30], features[1]) * regr_syy(features[30], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[30], features[1]) / sqrt(regr_sxx(features[30], features[1]) * regr_syy(features[30], features[1])))) END}, {'a': 0, 'b': 30, 'c': CASE WHEN regr_sxx(features[31], features[1]) * regr_syy(features[31], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[31], features[1]) / sqrt(regr_sxx(features[31], features[1]) * regr_syy(features[31], features[1])))) END}, {'a': 0, 'b': 31, 'c': CASE WHEN regr_sxx(features[32], features[1]) * regr_syy(features[32], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[32], features[1]) / sqrt(regr_sxx(features[32], features[1]) * regr_syy(features[32], features[1])))) END}, {'a': 0, 'b': 32, 'c': CASE WHEN regr_sxx(features[33], features[1]) * regr_syy(features[33], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[33], features[1]) / sqrt(regr_sxx(features[33], features[1]) * regr_syy(features[33], features[1])))) END}, {'a': 0, 'b': 33, 'c': CASE WHEN regr_sxx(features[34], features[1]) * regr_syy(features[34], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[34], features[1]) / sqrt(regr_sxx(features[34], features[1]) * regr_syy(features[34], features[1])))) END}, {'a': 0, 'b': 34, 'c': CASE WHEN regr_sxx(features[35], features[1]) * regr_syy(features[35], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[35], features[1]) / sqrt(regr_sxx(features[35], features[1]) * regr_syy(features[35], features[1])))) END}, {'a': 0, 'b': 35, 'c': CASE WHEN regr_sxx(features[36], features[1]) * regr_syy(features[36], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[36], features[1]) / sqrt(regr_sxx(features[36], features[1]) * regr_syy(features[36], features[1])))) END}, {'a': 0, 'b': 36, 'c': CASE WHEN regr_sxx(features[37], features[1]) * regr_syy(features[37], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[37], features[1]) / sqrt(regr_sxx(features[37], features[1]) * regr_syy(features[37], features[1])))) END}, {'a': 0, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[1]) * regr_syy(features[38], features[1]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[1]) / sqrt(regr_sxx(features[38], features[1]) * regr_syy(features[38], features[1])))) END}, {'a': 1, 'b': 2, 'c': CASE WHEN regr_sxx(features[3], features[2]) * regr_syy(features[3], features[2]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[3], features[2]) / sqrt(regr_sxx(features[3], features[2]) * regr_syy(features[3], features[2])))) END}, {'a': 1, 'b': 3, 'c': CASE WHEN regr_sxx(features[4], features[2]) * regr_syy(features[4], features[2]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[4], features[2]) / sqrt(regr_sxx(features[4], features[2]) * regr_syy(features[4], features[2])))) END}, {'a': 1, 'b': 4, 'c': CASE WHEN regr_sxx(features[5], features[2]) * regr_syy(features[5], features[2]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[5], features[2]) / sqrt(regr_sxx(features[5], features[2]) * regr_syy(features[5], features[2])))) END}, {'a': 1, 'b': 5, 'c': CASE WHEN regr_sxx(features[6], features[2]) * regr_syy(features[6], features[2]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[6], features[2]) / sqrt(regr_sxx(features[6], features[2]) * regr_syy(features[6], features[2])))) END}, {'a': 1, 'b': 6, 'c': CASE WHEN regr_sxx(features[7], features[2]) * regr_syy(features[7], features[2]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[7], features[2]) / sqrt(regr_sxx(features[7], features[2]) * regr_syy(features[7], features[2])))) END}, {'a': 1, 'b': 7, 'c': CASE WHEN regr_sxx(features[8], features[2]) * regr_syy(features[8], features[2]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[8], features[2]) / sqrt(regr_sxx(features[8], features[2]) * regr_syy(features[8], features[2])))) END}, {'a': 1, 'b': 8, 'c': CASE WHEN regr_sxx(features[9], features[2]) * regr_syy(features[9], features[2]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[9], features[2]) / sqrt(regr_sxx(features[9], features[2]) * regr_syy(features[9], features[2])))) END}, {'a': 1, 'b': 9, 'c': CASE WHEN regr_sxx(features[10], features[2]) * regr_syy(features[10], features[2]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[10], features[2]) / sqrt(regr_sxx(features[10], features[2]) * regr_syy(features[10], features[2])))) END}, {'a': 1, 'b': 10, 'c': CASE WHEN regr_sxx(features[11], features[2]) * regr_syy(features[11], features[2]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[11], features[2]) / sqrt(regr_sxx(features[11], features[2]) * regr_syy(features[11], features[2])))) END}, {'a': 1, 'b': 11, 'c': CASE WHEN regr_sxx(features[12], features[2]) * regr_syy(features[12], features[2]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[12], features[2]) / sqrt(regr_sxx(features[12], features[2]) * regr_syy(features[12], features[2])))) END}, {'a': 1, 'b': 12, 'c': CASE WHEN regr_sxx(features[13], features[2]) * regr_syy(features[13], features[2]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[13], features[2]) / sqrt(regr_sxx(features[13], features[2]) * regr_syy(features[13], features[2])))) END}, {'a': 1, 'b': 13, 'c': CASE WHEN regr_sxx(features[14], features[2]) * regr_syy(features[14], features[2]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[14], features[2]) / sqrt(regr_sxx(features[14], features[2]) * regr_syy(features[14], features[2])))) END}, {'a': 1, 'b': 14, 'c': CASE WHEN regr_sxx(features[15], features[2]) * regr_syy(features[15], features[2]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[15], features[2]) / sqrt(regr_sxx(features[15], features[2]) * regr_syy(features[15], features[2])))) END}, {'a': 1, 'b': 15, 'c': CASE WHEN regr_sxx(features[16], features[2]) * regr_syy(features[16], features[2]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[16], features[2]) / sqrt(regr_sxx(features[16], features[2]) * regr_syy(features[16], features[2])))) END}, {'a': 1, 'b': 16, 'c': CASE WHEN regr_sxx(features[17], features[2]) * regr_syy(features[17], features[2]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[17], features[2]) / sqrt(regr_sxx(features[17], features[2]) * regr_syy(features[17], features[2])))) END}, {'a': 1, 'b': 17, 'c': CASE WHEN regr_sxx(features[18], features[2]) * regr_syy(features[18], features[2]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[18], features[2]) / sqrt(regr_sxx(features[18], features[2]) * regr_syy(features[18], features[2])))) END}, {'a': 1, 'b': 18, 'c': CASE WHEN regr_sxx(features[19], features[2]) * regr_syy(features[19], features[2]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[19], features[2]) / sqrt(regr_sxx(features[19], features[2]) * regr_syy(features[19], features[2])))) END}, {'a': 1, 'b': 19, 'c': CASE WHEN regr_sxx(features[20], features[2]) * regr_syy(features[20], features[2]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[20], features[2]) / sqrt(regr_sxx(features[20], features[2]) * regr_syy(features[20], features[2])))) END}, {'a': 1, 'b': 20, 'c': CASE WHEN regr_sxx(features[21], features[2]) * regr_syy(features[21], features[2]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[21], features[2]) / sqrt(regr_sxx(features[21], features[2]) * regr_syy(features[21], features[2])))) END}, {'a': 1, 'b': 21, 'c': CASE WHEN regr_sxx(features[22], features[2]) * regr_syy(features[22], features[2]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[22], features[2]) / sqrt(regr_sxx(features[22], features[2]) * regr_syy(features[22], features[2])))) END}, {'a': 1, 'b': 22, 'c': CASE WHEN regr_sxx(features[23], features[2]) * regr_syy(features[23], features[2]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[23], features[2]) / sqrt(regr_sxx(features[23], features[2]) * regr_syy(features[23], features[2])))) END}, {'a': 1, 'b': 23, 'c': CASE WHEN regr_sxx(features[24], features[2]) * regr_syy(features[24], features[2]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[24], features[2]) / sqrt(regr_sxx(features[24], features[2]) * regr_syy(features[24], features[2])))) END}, {'a': 1, 'b': 24, 'c': CASE WHEN regr_sxx(features[25], features[2]) * regr_syy(features[25], features[2]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[25], features[2]) / sqrt(regr_sxx(features[25], features[2]) * regr_syy(features[25], features[2])))) END}, {'a': 1, 'b': 25, 'c': CASE WHEN regr_sxx(features[26], features[2]) * regr_syy(features[26], features[2]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[26], features[2]) / sqrt(regr_sxx(features[26], features[2]) * regr_syy(features[26], features[2])))) END}, {'a': 1, 'b': 26, 'c': CASE WHEN regr_sxx(features[27], features[2]) * regr_syy(features[27], features[2]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[27], features[2]) / sqrt(regr_sxx(features[27], features[2]) * regr_syy(features[27], features[2])))) END}, {'a': 1, 'b': 27, 'c': CASE WHEN regr_sxx(features[28], features[2]) * regr_syy(features[28], features[2]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[28], features[2]) / sqrt(regr_sxx(features[28], features[2]) * regr_syy(features[28], features[2])))) END}, {'a': 1, 'b': 28, 'c': CASE WHEN regr_sxx(features[29], features[2]) * regr_syy(features[29], features[2]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[29], features[2]) / sqrt(regr_sxx(features[29], features[2]) * regr_syy(features[29], features[2])))) END}, {'a': 1, 'b': 29, 'c': CASE WHEN regr_sxx(features[30], features[2]) * regr_syy(features[30], features[2]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[30], features[2]) / sqrt(regr_sxx(features[30], features[2]) * regr_syy(features[30], features[2])))) END}, {'a': 1, 'b': 30, 'c': CASE WHEN regr_sxx(features[31], features[2]) * regr_syy(features[31], features[2]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[31], features[2]) / sqrt(regr_sxx(features[31], features[2]) * regr_syy(features[31], features[2])))) END}, {'a': 1, 'b': 31, 'c': CASE WHEN regr_sxx(features[32], features[2]) * regr_syy(features[32], features[2]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[32], features[2]) / sqrt(regr_sxx(features[32], features[2]) * regr_syy(features[32], features[2])))) END}, {'a': 1, 'b': 32, 'c': CASE WHEN regr_sxx(features[33], features[2]) * regr_syy(features[33], features[2]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[33], features[2]) / sqrt(regr_sxx(features[33], features[2]) * regr_syy(features[33], features[2])))) END}, {'a': 1, 'b': 33, 'c': CASE WHEN regr_sxx(features[34], features[2]) * regr_syy(features[34], features[2]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[34], features[2]) / sqrt(regr_sxx(features[34], features[2]) * regr_syy(features[34], features[2])))) END}, {'a': 1, 'b': 34, 'c': CASE WHEN regr_sxx(features[35], features[2]) * regr_syy(features[35], features[2]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[35], features[2]) / sqrt(regr_sxx(features[35], features[2]) * regr_syy(features[35], features[2])))) END}, {'a': 1, 'b': 35, 'c': CASE WHEN regr_sxx(features[36], features[2]) * regr_syy(features[36], features[2]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[36], features[2]) / sqrt(regr_sxx(features[36], features[2]) * regr_syy(features[36], features[2])))) END}, {'a': 1, 'b': 36, 'c': CASE WHEN regr_sxx(features[37], features[2]) * regr_syy(features[37], features[2]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[37], features[2]) / sqrt(regr_sxx(features[37], features[2]) * regr_syy(features[37], features[2])))) END}, {'a': 1, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[2]) * regr_syy(features[38], features[2]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[2]) / sqrt(regr_sxx(features[38], features[2]) * regr_syy(features[38], features[2])))) END}, {'a': 2, 'b': 3, 'c': CASE WHEN regr_sxx(features[4], features[3]) * regr_syy(features[4], features[3]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[4], features[3]) / sqrt(regr_sxx(features[4], features[3]) * regr_syy(features[4], features[3])))) END}, {'a': 2, 'b': 4, 'c': CASE WHEN regr_sxx(features[5], features[3]) * regr_syy(features[5], features[3]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[5], features[3]) / sqrt(regr_sxx(features[5], features[3]) * regr_syy(features[5], features[3])))) END}, {'a': 2, 'b': 5, 'c': CASE WHEN regr_sxx(features[6], features[3]) * regr_syy(features[6], features[3]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[6], features[3]) / sqrt(regr_sxx(features[6], features[3]) * regr_syy(features[6], features[3])))) END}, {'a': 2, 'b': 6, 'c': CASE WHEN regr_sxx(features[7], features[3]) * regr_syy(features[7], features[3]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[7], features[3]) / sqrt(regr_sxx(features[7], features[3]) * regr_syy(features[7], features[3])))) END}, {'a': 2, 'b': 7, 'c': CASE WHEN regr_sxx(features[8], features[3]) * regr_syy(features[8], features[3]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[8], features[3]) / sqrt(regr_sxx(features[8], features[3]) * regr_syy(features[8], features[3])))) END}, {'a': 2, 'b': 8, 'c': CASE WHEN regr_sxx(features[9], features[3]) * regr_syy(features[9], features[3]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[9], features[3]) / sqrt(regr_sxx(features[9], features[3]) * regr_syy(features[9], features[3])))) END}, {'a': 2, 'b': 9, 'c': CASE WHEN regr_sxx(features[10], features[3]) * regr_syy(features[10], features[3]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[10], features[3]) / sqrt(regr_sxx(features[10], features[3]) * regr_syy(features[10], features[3])))) END}, {'a': 2, 'b': 10, 'c': CASE WHEN regr_sxx(features[11], features[3]) * regr_syy(features[11], features[3]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[11], features[3]) / sqrt(regr_sxx(features[11], features[3]) * regr_syy(features[11], features[3])))) END}, {'a': 2, 'b': 11, 'c': CASE WHEN regr_sxx(features[12], features[3]) * regr_syy(features[12], features[3]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[12], features[3]) / sqrt(regr_sxx(features[12], features[3]) * regr_syy(features[12], features[3])))) END}, {'a': 2, 'b': 12, 'c': CASE WHEN regr_sxx(features[13], features[3]) * regr_syy(features[13], features[3]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[13], features[3]) / sqrt(regr_sxx(features[13], features[3]) * regr_syy(features[13], features[3])))) END}, {'a': 2, 'b': 13, 'c': CASE WHEN regr_sxx(features[14], features[3]) * regr_syy(features[14], features[3]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[14], features[3]) / sqrt(regr_sxx(features[14], features[3]) * regr_syy(features[14], features[3])))) END}, {'a': 2, 'b': 14, 'c': CASE WHEN regr_sxx(features[15], features[3]) * regr_syy(features[15], features[3]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[15], features[3]) / sqrt(regr_sxx(features[15], features[3]) * regr_syy(features[15], features[3])))) END}, {'a': 2, 'b': 15, 'c': CASE WHEN regr_sxx(features[16], features[3]) * regr_syy(features[16], features[3]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[16], features[3]) / sqrt(regr_sxx(features[16], features[3]) * regr_syy(features[16], features[3])))) END}, {'a': 2, 'b': 16, 'c': CASE WHEN regr_sxx(features[17], features[3]) * regr_syy(features[17], features[3]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[17], features[3]) / sqrt(regr_sxx(features[17], features[3]) * regr_syy(features[17], features[3])))) END}, {'a': 2, 'b': 17, 'c': CASE WHEN regr_sxx(features[18], features[3]) * regr_syy(features[18], features[3]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[18], features[3]) / sqrt(regr_sxx(features[18], features[3]) * regr_syy(features[18], features[3])))) END}, {'a': 2, 'b': 18, 'c': CASE WHEN regr_sxx(features[19], features[3]) * regr_syy(features[19], features[3]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[19], features[3]) / sqrt(regr_sxx(features[19], features[3]) * regr_syy(features[19], features[3])))) END}, {'a': 2, 'b': 19, 'c': CASE WHEN regr_sxx(features[20], features[3]) * regr_syy(features[20], features[3]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[20], features[3]) / sqrt(regr_sxx(features[20], features[3]) * regr_syy(features[20], features[3])))) END}, {'a': 2, 'b': 20, 'c': CASE WHEN regr_sxx(features[21], features[3]) * regr_syy(features[21], features[3]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[21], features[3]) / sqrt(regr_sxx(features[21], features[3]) * regr_syy(features[21], features[3])))) END}, {'a': 2, 'b': 21, 'c': CASE WHEN regr_sxx(features[22], features[3]) * regr_syy(features[22], features[3]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[22], features[3]) / sqrt(regr_sxx(features[22], features[3]) * regr_syy(features[22], features[3])))) END}, {'a': 2, 'b': 22, 'c': CASE WHEN regr_sxx(features[23], features[3]) * regr_syy(features[23], features[3]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[23], features[3]) / sqrt(regr_sxx(features[23], features[3]) * regr_syy(features[23], features[3])))) END}, {'a': 2, 'b': 23, 'c': CASE WHEN regr_sxx(features[24], features[3]) * regr_syy(features[24], features[3]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[24], features[3]) / sqrt(regr_sxx(features[24], features[3]) * regr_syy(features[24], features[3])))) END}, {'a': 2, 'b': 24, 'c': CASE WHEN regr_sxx(features[25], features[3]) * regr_syy(features[25], features[3]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[25], features[3]) / sqrt(regr_sxx(features[25], features[3]) * regr_syy(features[25], features[3])))) END}, {'a': 2, 'b': 25, 'c': CASE WHEN regr_sxx(features[26], features[3]) * regr_syy(features[26], features[3]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[26], features[3]) / sqrt(regr_sxx(features[26], features[3]) * regr_syy(features[26], features[3])))) END}, {'a': 2, 'b': 26, 'c': CASE WHEN regr_sxx(features[27], features[3]) * regr_syy(features[27], features[3]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[27], features[3]) / sqrt(regr_sxx(features[27], features[3]) * regr_syy(features[27], features[3])))) END}, {'a': 2, 'b': 27, 'c': CASE WHEN regr_sxx(features[28], features[3]) * regr_syy(features[28], features[3]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[28], features[3]) / sqrt(regr_sxx(features[28], features[3]) * regr_syy(features[28], features[3])))) END}, {'a': 2, 'b': 28, 'c': CASE WHEN regr_sxx(features[29], features[3]) * regr_syy(features[29], features[3]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[29], features[3]) / sqrt(regr_sxx(features[29], features[3]) * regr_syy(features[29], features[3])))) END}, {'a': 2, 'b': 29, 'c': CASE WHEN regr_sxx(features[30], features[3]) * regr_syy(features[30], features[3]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[30], features[3]) / sqrt(regr_sxx(features[30], features[3]) * regr_syy(features[30], features[3])))) END}, {'a': 2, 'b': 30, 'c': CASE WHEN regr_sxx(features[31], features[3]) * regr_syy(features[31], features[3]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[31], features[3]) / sqrt(regr_sxx(features[31], features[3]) * regr_syy(features[31], features[3])))) END}, {'a': 2, 'b': 31, 'c': CASE WHEN regr_sxx(features[32], features[3]) * regr_syy(features[32], features[3]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[32], features[3]) / sqrt(regr_sxx(features[32], features[3]) * regr_syy(features[32], features[3])))) END}, {'a': 2, 'b': 32, 'c': CASE WHEN regr_sxx(features[33], features[3]) * regr_syy(features[33], features[3]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[33], features[3]) / sqrt(regr_sxx(features[33], features[3]) * regr_syy(features[33], features[3])))) END}, {'a': 2, 'b': 33, 'c': CASE WHEN regr_sxx(features[34], features[3]) * regr_syy(features[34], features[3]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[34], features[3]) / sqrt(regr_sxx(features[34], features[3]) * regr_syy(features[34], features[3])))) END}, {'a': 2, 'b': 34, 'c': CASE WHEN regr_sxx(features[35], features[3]) * regr_syy(features[35], features[3]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[35], features[3]) / sqrt(regr_sxx(features[35], features[3]) * regr_syy(features[35], features[3])))) END}, {'a': 2, 'b': 35, 'c': CASE WHEN regr_sxx(features[36], features[3]) * regr_syy(features[36], features[3]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[36], features[3]) / sqrt(regr_sxx(features[36], features[3]) * regr_syy(features[36], features[3])))) END}, {'a': 2, 'b': 36, 'c': CASE WHEN regr_sxx(features[37], features[3]) * regr_syy(features[37], features[3]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[37], features[3]) / sqrt(regr_sxx(features[37], features[3]) * regr_syy(features[37], features[3])))) END}, {'a': 2, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[3]) * regr_syy(features[38], features[3]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[3]) / sqrt(regr_sxx(features[38], features[3]) * regr_syy(features[38], features[3])))) END}, {'a': 3, 'b': 4, 'c': CASE WHEN regr_sxx(features[5], features[4]) * regr_syy(features[5], features[4]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[5], features[4]) / sqrt(regr_sxx(features[5], features[4]) * regr_syy(features[5], features[4])))) END}, {'a': 3, 'b': 5, 'c': CASE WHEN regr_sxx(features[6], features[4]) * regr_syy(features[6], features[4]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[6], features[4]) / sqrt(regr_sxx(features[6], features[4]) * regr_syy(features[6], features[4])))) END}, {'a': 3, 'b': 6, 'c': CASE WHEN regr_sxx(features[7], features[4]) * regr_syy(features[7], features[4]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[7], features[4]) / sqrt(regr_sxx(features[7], features[4]) * regr_syy(features[7], features[4])))) END}, {'a': 3, 'b': 7, 'c': CASE WHEN regr_sxx(features[8], features[4]) * regr_syy(features[8], features[4]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[8], features[4]) / sqrt(regr_sxx(features[8], features[4]) * regr_syy(features[8], features[4])))) END}, {'a': 3, 'b': 8, 'c': CASE WHEN regr_sxx(features[9], features[4]) * regr_syy(features[9], features[4]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[9], features[4]) / sqrt(regr_sxx(features[9], features[4]) * regr_syy(features[9], features[4])))) END}, {'a': 3, 'b': 9, 'c': CASE WHEN regr_sxx(features[10], features[4]) * regr_syy(features[10], features[4]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[10], features[4]) / sqrt(regr_sxx(features[10], features[4]) * regr_syy(features[10], features[4])))) END}, {'a': 3, 'b': 10, 'c': CASE WHEN regr_sxx(features[11], features[4]) * regr_syy(features[11], features[4]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[11], features[4]) / sqrt(regr_sxx(features[11], features[4]) * regr_syy(features[11], features[4])))) END}, {'a': 3, 'b': 11, 'c': CASE WHEN regr_sxx(features[12], features[4]) * regr_syy(features[12], features[4]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[12], features[4]) / sqrt(regr_sxx(features[12], features[4]) * regr_syy(features[12], features[4])))) END}, {'a': 3, 'b': 12, 'c': CASE WHEN regr_sxx(features[13], features[4]) * regr_syy(features[13], features[4]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[13], features[4]) / sqrt(regr_sxx(features[13], features[4]) * regr_syy(features[13], features[4])))) END}, {'a': 3, 'b': 13, 'c': CASE WHEN regr_sxx(features[14], features[4]) * regr_syy(features[14], features[4]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[14], features[4]) / sqrt(regr_sxx(features[14], features[4]) * regr_syy(features[14], features[4])))) END}, {'a': 3, 'b': 14, 'c': CASE WHEN regr_sxx(features[15], features[4]) * regr_syy(features[15], features[4]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[15], features[4]) / sqrt(regr_sxx(features[15], features[4]) * regr_syy(features[15], features[4])))) END}, {'a': 3, 'b': 15, 'c': CASE WHEN regr_sxx(features[16], features[4]) * regr_syy(features[16], features[4]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[16], features[4]) / sqrt(regr_sxx(features[16], features[4]) * regr_syy(features[16], features[4])))) END}, {'a': 3, 'b': 16, 'c': CASE WHEN regr_sxx(features[17], features[4]) * regr_syy(features[17], features[4]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[17], features[4]) / sqrt(regr_sxx(features[17], features[4]) * regr_syy(features[17], features[4])))) END}, {'a': 3, 'b': 17, 'c': CASE WHEN regr_sxx(features[18], features[4]) * regr_syy(features[18], features[4]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[18], features[4]) / sqrt(regr_sxx(features[18], features[4]) * regr_syy(features[18], features[4])))) END}, {'a': 3, 'b': 18, 'c': CASE WHEN regr_sxx(features[19], features[4]) * regr_syy(features[19], features[4]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[19], features[4]) / sqrt(regr_sxx(features[19], features[4]) * regr_syy(features[19], features[4])))) END}, {'a': 3, 'b': 19, 'c': CASE WHEN regr_sxx(features[20], features[4]) * regr_syy(features[20], features[4]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[20], features[4]) / sqrt(regr_sxx(features[20], features[4]) * regr_syy(features[20], features[4])))) END}, {'a': 3, 'b': 20, 'c': CASE WHEN regr_sxx(features[21], features[4]) * regr_syy(features[21], features[4]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[21], features[4]) / sqrt(regr_sxx(features[21], features[4]) * regr_syy(features[21], features[4])))) END}, {'a': 3, 'b': 21, 'c': CASE WHEN regr_sxx(features[22], features[4]) * regr_syy(features[22], features[4]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[22], features[4]) / sqrt(regr_sxx(features[22], features[4]) * regr_syy(features[22], features[4])))) END}, {'a': 3, 'b': 22, 'c': CASE WHEN regr_sxx(features[23], features[4]) * regr_syy(features[23], features[4]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[23], features[4]) / sqrt(regr_sxx(features[23], features[4]) * regr_syy(features[23], features[4])))) END}, {'a': 3, 'b': 23, 'c': CASE WHEN regr_sxx(features[24], features[4]) * regr_syy(features[24], features[4]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[24], features[4]) / sqrt(regr_sxx(features[24], features[4]) * regr_syy(features[24], features[4])))) END}, {'a': 3, 'b': 24, 'c': CASE WHEN regr_sxx(features[25], features[4]) * regr_syy(features[25], features[4]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[25], features[4]) / sqrt(regr_sxx(features[25], features[4]) * regr_syy(features[25], features[4])))) END}, {'a': 3, 'b': 25, 'c': CASE WHEN regr_sxx(features[26], features[4]) * regr_syy(features[26], features[4]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[26], features[4]) / sqrt(regr_sxx(features[26], features[4]) * regr_syy(features[26], features[4])))) END}, {'a': 3, 'b': 26, 'c': CASE WHEN regr_sxx(features[27], features[4]) * regr_syy(features[27], features[4]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[27], features[4]) / sqrt(regr_sxx(features[27], features[4]) * regr_syy(features[27], features[4])))) END}, {'a': 3, 'b': 27, 'c': CASE WHEN regr_sxx(features[28], features[4]) * regr_syy(features[28], features[4]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[28], features[4]) / sqrt(regr_sxx(features[28], features[4]) * regr_syy(features[28], features[4])))) END}, {'a': 3, 'b': 28, 'c': CASE WHEN regr_sxx(features[29], features[4]) * regr_syy(features[29], features[4]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[29], features[4]) / sqrt(regr_sxx(features[29], features[4]) * regr_syy(features[29], features[4])))) END}, {'a': 3, 'b': 29, 'c': CASE WHEN regr_sxx(features[30], features[4]) * regr_syy(features[30], features[4]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[30], features[4]) / sqrt(regr_sxx(features[30], features[4]) * regr_syy(features[30], features[4])))) END}, {'a': 3, 'b': 30, 'c': CASE WHEN regr_sxx(features[31], features[4]) * regr_syy(features[31], features[4]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[31], features[4]) / sqrt(regr_sxx(features[31], features[4]) * regr_syy(features[31], features[4])))) END}, {'a': 3, 'b': 31, 'c': CASE WHEN regr_sxx(features[32], features[4]) * regr_syy(features[32], features[4]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[32], features[4]) / sqrt(regr_sxx(features[32], features[4]) * regr_syy(features[32], features[4])))) END}, {'a': 3, 'b': 32, 'c': CASE WHEN regr_sxx(features[33], features[4]) * regr_syy(features[33], features[4]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[33], features[4]) / sqrt(regr_sxx(features[33], features[4]) * regr_syy(features[33], features[4])))) END}, {'a': 3, 'b': 33, 'c': CASE WHEN regr_sxx(features[34], features[4]) * regr_syy(features[34], features[4]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[34], features[4]) / sqrt(regr_sxx(features[34], features[4]) * regr_syy(features[34], features[4])))) END}, {'a': 3, 'b': 34, 'c': CASE WHEN regr_sxx(features[35], features[4]) * regr_syy(features[35], features[4]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[35], features[4]) / sqrt(regr_sxx(features[35], features[4]) * regr_syy(features[35], features[4])))) END}, {'a': 3, 'b': 35, 'c': CASE WHEN regr_sxx(features[36], features[4]) * regr_syy(features[36], features[4]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[36], features[4]) / sqrt(regr_sxx(features[36], features[4]) * regr_syy(features[36], features[4])))) END}, {'a': 3, 'b': 36, 'c': CASE WHEN regr_sxx(features[37], features[4]) * regr_syy(features[37], features[4]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[37], features[4]) / sqrt(regr_sxx(features[37], features[4]) * regr_syy(features[37], features[4])))) END}, {'a': 3, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[4]) * regr_syy(features[38], features[4]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[4]) / sqrt(regr_sxx(features[38], features[4]) * regr_syy(features[38], features[4])))) END}, {'a': 4, 'b': 5, 'c': CASE WHEN regr_sxx(features[6], features[5]) * regr_syy(features[6], features[5]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[6], features[5]) / sqrt(regr_sxx(features[6], features[5]) * regr_syy(features[6], features[5])))) END}, {'a': 4, 'b': 6, 'c': CASE WHEN regr_sxx(features[7], features[5]) * regr_syy(features[7], features[5]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[7], features[5]) / sqrt(regr_sxx(features[7], features[5]) * regr_syy(features[7], features[5])))) END}, {'a': 4, 'b': 7, 'c': CASE WHEN regr_sxx(features[8], features[5]) * regr_syy(features[8], features[5]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[8], features[5]) / sqrt(regr_sxx(features[8], features[5]) * regr_syy(features[8], features[5])))) END}, {'a': 4, 'b': 8, 'c': CASE WHEN regr_sxx(features[9], features[5]) * regr_syy(features[9], features[5]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[9], features[5]) / sqrt(regr_sxx(features[9], features[5]) * regr_syy(features[9], features[5])))) END}, {'a': 4, 'b': 9, 'c': CASE WHEN regr_sxx(features[10], features[5]) * regr_syy(features[10], features[5]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[10], features[5]) / sqrt(regr_sxx(features[10], features[5]) * regr_syy(features[10], features[5])))) END}, {'a': 4, 'b': 10, 'c': CASE WHEN regr_sxx(features[11], features[5]) * regr_syy(features[11], features[5]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[11], features[5]) / sqrt(regr_sxx(features[11], features[5]) * regr_syy(features[11], features[5])))) END}, {'a': 4, 'b': 11, 'c': CASE WHEN regr_sxx(features[12], features[5]) * regr_syy(features[12], features[5]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[12], features[5]) / sqrt(regr_sxx(features[12], features[5]) * regr_syy(features[12], features[5])))) END}, {'a': 4, 'b': 12, 'c': CASE WHEN regr_sxx(features[13], features[5]) * regr_syy(features[13], features[5]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[13], features[5]) / sqrt(regr_sxx(features[13], features[5]) * regr_syy(features[13], features[5])))) END}, {'a': 4, 'b': 13, 'c': CASE WHEN regr_sxx(features[14], features[5]) * regr_syy(features[14], features[5]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[14], features[5]) / sqrt(regr_sxx(features[14], features[5]) * regr_syy(features[14], features[5])))) END}, {'a': 4, 'b': 14, 'c': CASE WHEN regr_sxx(features[15], features[5]) * regr_syy(features[15], features[5]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[15], features[5]) / sqrt(regr_sxx(features[15], features[5]) * regr_syy(features[15], features[5])))) END}, {'a': 4, 'b': 15, 'c': CASE WHEN regr_sxx(features[16], features[5]) * regr_syy(features[16], features[5]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[16], features[5]) / sqrt(regr_sxx(features[16], features[5]) * regr_syy(features[16], features[5])))) END}, {'a': 4, 'b': 16, 'c': CASE WHEN regr_sxx(features[17], features[5]) * regr_syy(features[17], features[5]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[17], features[5]) / sqrt(regr_sxx(features[17], features[5]) * regr_syy(features[17], features[5])))) END}, {'a': 4, 'b': 17, 'c': CASE WHEN regr_sxx(features[18], features[5]) * regr_syy(features[18], features[5]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[18], features[5]) / sqrt(regr_sxx(features[18], features[5]) * regr_syy(features[18], features[5])))) END}, {'a': 4, 'b': 18, 'c': CASE WHEN regr_sxx(features[19], features[5]) * regr_syy(features[19], features[5]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[19], features[5]) / sqrt(regr_sxx(features[19], features[5]) * regr_syy(features[19], features[5])))) END}, {'a': 4, 'b': 19, 'c': CASE WHEN regr_sxx(features[20], features[5]) * regr_syy(features[20], features[5]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[20], features[5]) / sqrt(regr_sxx(features[20], features[5]) * regr_syy(features[20], features[5])))) END}, {'a': 4, 'b': 20, 'c': CASE WHEN regr_sxx(features[21], features[5]) * regr_syy(features[21], features[5]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[21], features[5]) / sqrt(regr_sxx(features[21], features[5]) * regr_syy(features[21], features[5])))) END}, {'a': 4, 'b': 21, 'c': CASE WHEN regr_sxx(features[22], features[5]) * regr_syy(features[22], features[5]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[22], features[5]) / sqrt(regr_sxx(features[22], features[5]) * regr_syy(features[22], features[5])))) END}, {'a': 4, 'b': 22, 'c': CASE WHEN regr_sxx(features[23], features[5]) * regr_syy(features[23], features[5]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[23], features[5]) / sqrt(regr_sxx(features[23], features[5]) * regr_syy(features[23], features[5])))) END}, {'a': 4, 'b': 23, 'c': CASE WHEN regr_sxx(features[24], features[5]) * regr_syy(features[24], features[5]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[24], features[5]) / sqrt(regr_sxx(features[24], features[5]) * regr_syy(features[24], features[5])))) END}, {'a': 4, 'b': 24, 'c': CASE WHEN regr_sxx(features[25], features[5]) * regr_syy(features[25], features[5]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[25], features[5]) / sqrt(regr_sxx(features[25], features[5]) * regr_syy(features[25], features[5])))) END}, {'a': 4, 'b': 25, 'c': CASE WHEN regr_sxx(features[26], features[5]) * regr_syy(features[26], features[5]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[26], features[5]) / sqrt(regr_sxx(features[26], features[5]) * regr_syy(features[26], features[5])))) END}, {'a': 4, 'b': 26, 'c': CASE WHEN regr_sxx(features[27], features[5]) * regr_syy(features[27], features[5]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[27], features[5]) / sqrt(regr_sxx(features[27], features[5]) * regr_syy(features[27], features[5])))) END}, {'a': 4, 'b': 27, 'c': CASE WHEN regr_sxx(features[28], features[5]) * regr_syy(features[28], features[5]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[28], features[5]) / sqrt(regr_sxx(features[28], features[5]) * regr_syy(features[28], features[5])))) END}, {'a': 4, 'b': 28, 'c': CASE WHEN regr_sxx(features[29], features[5]) * regr_syy(features[29], features[5]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[29], features[5]) / sqrt(regr_sxx(features[29], features[5]) * regr_syy(features[29], features[5])))) END}, {'a': 4, 'b': 29, 'c': CASE WHEN regr_sxx(features[30], features[5]) * regr_syy(features[30], features[5]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[30], features[5]) / sqrt(regr_sxx(features[30], features[5]) * regr_syy(features[30], features[5])))) END}, {'a': 4, 'b': 30, 'c': CASE WHEN regr_sxx(features[31], features[5]) * regr_syy(features[31], features[5]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[31], features[5]) / sqrt(regr_sxx(features[31], features[5]) * regr_syy(features[31], features[5])))) END}, {'a': 4, 'b': 31, 'c': CASE WHEN regr_sxx(features[32], features[5]) * regr_syy(features[32], features[5]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[32], features[5]) / sqrt(regr_sxx(features[32], features[5]) * regr_syy(features[32], features[5])))) END}, {'a': 4, 'b': 32, 'c': CASE WHEN regr_sxx(features[33], features[5]) * regr_syy(features[33], features[5]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[33], features[5]) / sqrt(regr_sxx(features[33], features[5]) * regr_syy(features[33], features[5])))) END}, {'a': 4, 'b': 33, 'c': CASE WHEN regr_sxx(features[34], features[5]) * regr_syy(features[34], features[5]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[34], features[5]) / sqrt(regr_sxx(features[34], features[5]) * regr_syy(features[34], features[5])))) END}, {'a': 4, 'b': 34, 'c': CASE WHEN regr_sxx(features[35], features[5]) * regr_syy(features[35], features[5]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[35], features[5]) / sqrt(regr_sxx(features[35], features[5]) * regr_syy(features[35], features[5])))) END}, {'a': 4, 'b': 35, 'c': CASE WHEN regr_sxx(features[36], features[5]) * regr_syy(features[36], features[5]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[36], features[5]) / sqrt(regr_sxx(features[36], features[5]) * regr_syy(features[36], features[5])))) END}, {'a': 4, 'b': 36, 'c': CASE WHEN regr_sxx(features[37], features[5]) * regr_syy(features[37], features[5]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[37], features[5]) / sqrt(regr_sxx(features[37], features[5]) * regr_syy(features[37], features[5])))) END}, {'a': 4, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[5]) * regr_syy(features[38], features[5]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[5]) / sqrt(regr_sxx(features[38], features[5]) * regr_syy(features[38], features[5])))) END}, {'a': 5, 'b': 6, 'c': CASE WHEN regr_sxx(features[7], features[6]) * regr_syy(features[7], features[6]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[7], features[6]) / sqrt(regr_sxx(features[7], features[6]) * regr_syy(features[7], features[6])))) END}, {'a': 5, 'b': 7, 'c': CASE WHEN regr_sxx(features[8], features[6]) * regr_syy(features[8], features[6]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[8], features[6]) / sqrt(regr_sxx(features[8], features[6]) * regr_syy(features[8], features[6])))) END}, {'a': 5, 'b': 8, 'c': CASE WHEN regr_sxx(features[9], features[6]) * regr_syy(features[9], features[6]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[9], features[6]) / sqrt(regr_sxx(features[9], features[6]) * regr_syy(features[9], features[6])))) END}, {'a': 5, 'b': 9, 'c': CASE WHEN regr_sxx(features[10], features[6]) * regr_syy(features[10], features[6]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[10], features[6]) / sqrt(regr_sxx(features[10], features[6]) * regr_syy(features[10], features[6])))) END}, {'a': 5, 'b': 10, 'c': CASE WHEN regr_sxx(features[11], features[6]) * regr_syy(features[11], features[6]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[11], features[6]) / sqrt(regr_sxx(features[11], features[6]) * regr_syy(features[11], features[6])))) END}, {'a': 5, 'b': 11, 'c': CASE WHEN regr_sxx(features[12], features[6]) * regr_syy(features[12], features[6]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[12], features[6]) / sqrt(regr_sxx(features[12], features[6]) * regr_syy(features[12], features[6])))) END}, {'a': 5, 'b': 12, 'c': CASE WHEN regr_sxx(features[13], features[6]) * regr_syy(features[13], features[6]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[13], features[6]) / sqrt(regr_sxx(features[13], features[6]) * regr_syy(features[13], features[6])))) END}, {'a': 5, 'b': 13, 'c': CASE WHEN regr_sxx(features[14], features[6]) * regr_syy(features[14], features[6]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[14], features[6]) / sqrt(regr_sxx(features[14], features[6]) * regr_syy(features[14], features[6])))) END}, {'a': 5, 'b': 14, 'c': CASE WHEN regr_sxx(features[15], features[6]) * regr_syy(features[15], features[6]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[15], features[6]) / sqrt(regr_sxx(features[15], features[6]) * regr_syy(features[15], features[6])))) END}, {'a': 5, 'b': 15, 'c': CASE WHEN regr_sxx(features[16], features[6]) * regr_syy(features[16], features[6]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[16], features[6]) / sqrt(regr_sxx(features[16], features[6]) * regr_syy(features[16], features[6])))) END}, {'a': 5, 'b': 16, 'c': CASE WHEN regr_sxx(features[17], features[6]) * regr_syy(features[17], features[6]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[17], features[6]) / sqrt(regr_sxx(features[17], features[6]) * regr_syy(features[17], features[6])))) END}, {'a': 5, 'b': 17, 'c': CASE WHEN regr_sxx(features[18], features[6]) * regr_syy(features[18], features[6]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[18], features[6]) / sqrt(regr_sxx(features[18], features[6]) * regr_syy(features[18], features[6])))) END}, {'a': 5, 'b': 18, 'c': CASE WHEN regr_sxx(features[19], features[6]) * regr_syy(features[19], features[6]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[19], features[6]) / sqrt(regr_sxx(features[19], features[6]) * regr_syy(features[19], features[6])))) END}, {'a': 5, 'b': 19, 'c': CASE WHEN regr_sxx(features[20], features[6]) * regr_syy(features[20], features[6]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[20], features[6]) / sqrt(regr_sxx(features[20], features[6]) * regr_syy(features[20], features[6])))) END}, {'a': 5, 'b': 20, 'c': CASE WHEN regr_sxx(features[21], features[6]) * regr_syy(features[21], features[6]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[21], features[6]) / sqrt(regr_sxx(features[21], features[6]) * regr_syy(features[21], features[6])))) END}, {'a': 5, 'b': 21, 'c': CASE WHEN regr_sxx(features[22], features[6]) * regr_syy(features[22], features[6]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[22], features[6]) / sqrt(regr_sxx(features[22], features[6]) * regr_syy(features[22], features[6])))) END}, {'a': 5, 'b': 22, 'c': CASE WHEN regr_sxx(features[23], features[6]) * regr_syy(features[23], features[6]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[23], features[6]) / sqrt(regr_sxx(features[23], features[6]) * regr_syy(features[23], features[6])))) END}, {'a': 5, 'b': 23, 'c': CASE WHEN regr_sxx(features[24], features[6]) * regr_syy(features[24], features[6]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[24], features[6]) / sqrt(regr_sxx(features[24], features[6]) * regr_syy(features[24], features[6])))) END}, {'a': 5, 'b': 24, 'c': CASE WHEN regr_sxx(features[25], features[6]) * regr_syy(features[25], features[6]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[25], features[6]) / sqrt(regr_sxx(features[25], features[6]) * regr_syy(features[25], features[6])))) END}, {'a': 5, 'b': 25, 'c': CASE WHEN regr_sxx(features[26], features[6]) * regr_syy(features[26], features[6]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[26], features[6]) / sqrt(regr_sxx(features[26], features[6]) * regr_syy(features[26], features[6])))) END}, {'a': 5, 'b': 26, 'c': CASE WHEN regr_sxx(features[27], features[6]) * regr_syy(features[27], features[6]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[27], features[6]) / sqrt(regr_sxx(features[27], features[6]) * regr_syy(features[27], features[6])))) END}, {'a': 5, 'b': 27, 'c': CASE WHEN regr_sxx(features[28], features[6]) * regr_syy(features[28], features[6]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[28], features[6]) / sqrt(regr_sxx(features[28], features[6]) * regr_syy(features[28], features[6])))) END}, {'a': 5, 'b': 28, 'c': CASE WHEN regr_sxx(features[29], features[6]) * regr_syy(features[29], features[6]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[29], features[6]) / sqrt(regr_sxx(features[29], features[6]) * regr_syy(features[29], features[6])))) END}, {'a': 5, 'b': 29, 'c': CASE WHEN regr_sxx(features[30], features[6]) * regr_syy(features[30], features[6]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[30], features[6]) / sqrt(regr_sxx(features[30], features[6]) * regr_syy(features[30], features[6])))) END}, {'a': 5, 'b': 30, 'c': CASE WHEN regr_sxx(features[31], features[6]) * regr_syy(features[31], features[6]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[31], features[6]) / sqrt(regr_sxx(features[31], features[6]) * regr_syy(features[31], features[6])))) END}, {'a': 5, 'b': 31, 'c': CASE WHEN regr_sxx(features[32], features[6]) * regr_syy(features[32], features[6]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[32], features[6]) / sqrt(regr_sxx(features[32], features[6]) * regr_syy(features[32], features[6])))) END}, {'a': 5, 'b': 32, 'c': CASE WHEN regr_sxx(features[33], features[6]) * regr_syy(features[33], features[6]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[33], features[6]) / sqrt(regr_sxx(features[33], features[6]) * regr_syy(features[33], features[6])))) END}, {'a': 5, 'b': 33, 'c': CASE WHEN regr_sxx(features[34], features[6]) * regr_syy(features[34], features[6]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[34], features[6]) / sqrt(regr_sxx(features[34], features[6]) * regr_syy(features[34], features[6])))) END}, {'a': 5, 'b': 34, 'c': CASE WHEN regr_sxx(features[35], features[6]) * regr_syy(features[35], features[6]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[35], features[6]) / sqrt(regr_sxx(features[35], features[6]) * regr_syy(features[35], features[6])))) END}, {'a': 5, 'b': 35, 'c': CASE WHEN regr_sxx(features[36], features[6]) * regr_syy(features[36], features[6]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[36], features[6]) / sqrt(regr_sxx(features[36], features[6]) * regr_syy(features[36], features[6])))) END}, {'a': 5, 'b': 36, 'c': CASE WHEN regr_sxx(features[37], features[6]) * regr_syy(features[37], features[6]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[37], features[6]) / sqrt(regr_sxx(features[37], features[6]) * regr_syy(features[37], features[6])))) END}, {'a': 5, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[6]) * regr_syy(features[38], features[6]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[6]) / sqrt(regr_sxx(features[38], features[6]) * regr_syy(features[38], features[6])))) END}, {'a': 6, 'b': 7, 'c': CASE WHEN regr_sxx(features[8], features[7]) * regr_syy(features[8], features[7]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[8], features[7]) / sqrt(regr_sxx(features[8], features[7]) * regr_syy(features[8], features[7])))) END}, {'a': 6, 'b': 8, 'c': CASE WHEN regr_sxx(features[9], features[7]) * regr_syy(features[9], features[7]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[9], features[7]) / sqrt(regr_sxx(features[9], features[7]) * regr_syy(features[9], features[7])))) END}, {'a': 6, 'b': 9, 'c': CASE WHEN regr_sxx(features[10], features[7]) * regr_syy(features[10], features[7]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[10], features[7]) / sqrt(regr_sxx(features[10], features[7]) * regr_syy(features[10], features[7])))) END}, {'a': 6, 'b': 10, 'c': CASE WHEN regr_sxx(features[11], features[7]) * regr_syy(features[11], features[7]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[11], features[7]) / sqrt(regr_sxx(features[11], features[7]) * regr_syy(features[11], features[7])))) END}, {'a': 6, 'b': 11, 'c': CASE WHEN regr_sxx(features[12], features[7]) * regr_syy(features[12], features[7]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[12], features[7]) / sqrt(regr_sxx(features[12], features[7]) * regr_syy(features[12], features[7])))) END}, {'a': 6, 'b': 12, 'c': CASE WHEN regr_sxx(features[13], features[7]) * regr_syy(features[13], features[7]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[13], features[7]) / sqrt(regr_sxx(features[13], features[7]) * regr_syy(features[13], features[7])))) END}, {'a': 6, 'b': 13, 'c': CASE WHEN regr_sxx(features[14], features[7]) * regr_syy(features[14], features[7]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[14], features[7]) / sqrt(regr_sxx(features[14], features[7]) * regr_syy(features[14], features[7])))) END}, {'a': 6, 'b': 14, 'c': CASE WHEN regr_sxx(features[15], features[7]) * regr_syy(features[15], features[7]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[15], features[7]) / sqrt(regr_sxx(features[15], features[7]) * regr_syy(features[15], features[7])))) END}, {'a': 6, 'b': 15, 'c': CASE WHEN regr_sxx(features[16], features[7]) * regr_syy(features[16], features[7]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[16], features[7]) / sqrt(regr_sxx(features[16], features[7]) * regr_syy(features[16], features[7])))) END}, {'a': 6, 'b': 16, 'c': CASE WHEN regr_sxx(features[17], features[7]) * regr_syy(features[17], features[7]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[17], features[7]) / sqrt(regr_sxx(features[17], features[7]) * regr_syy(features[17], features[7])))) END}, {'a': 6, 'b': 17, 'c': CASE WHEN regr_sxx(features[18], features[7]) * regr_syy(features[18], features[7]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[18], features[7]) / sqrt(regr_sxx(features[18], features[7]) * regr_syy(features[18], features[7])))) END}, {'a': 6, 'b': 18, 'c': CASE WHEN regr_sxx(features[19], features[7]) * regr_syy(features[19], features[7]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[19], features[7]) / sqrt(regr_sxx(features[19], features[7]) * regr_syy(features[19], features[7])))) END}, {'a': 6, 'b': 19, 'c': CASE WHEN regr_sxx(features[20], features[7]) * regr_syy(features[20], features[7]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[20], features[7]) / sqrt(regr_sxx(features[20], features[7]) * regr_syy(features[20], features[7])))) END}, {'a': 6, 'b': 20, 'c': CASE WHEN regr_sxx(features[21], features[7]) * regr_syy(features[21], features[7]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[21], features[7]) / sqrt(regr_sxx(features[21], features[7]) * regr_syy(features[21], features[7])))) END}, {'a': 6, 'b': 21, 'c': CASE WHEN regr_sxx(features[22], features[7]) * regr_syy(features[22], features[7]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[22], features[7]) / sqrt(regr_sxx(features[22], features[7]) * regr_syy(features[22], features[7])))) END}, {'a': 6, 'b': 22, 'c': CASE WHEN regr_sxx(features[23], features[7]) * regr_syy(features[23], features[7]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[23], features[7]) / sqrt(regr_sxx(features[23], features[7]) * regr_syy(features[23], features[7])))) END}, {'a': 6, 'b': 23, 'c': CASE WHEN regr_sxx(features[24], features[7]) * regr_syy(features[24], features[7]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[24], features[7]) / sqrt(regr_sxx(features[24], features[7]) * regr_syy(features[24], features[7])))) END}, {'a': 6, 'b': 24, 'c': CASE WHEN regr_sxx(features[25], features[7]) * regr_syy(features[25], features[7]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[25], features[7]) / sqrt(regr_sxx(features[25], features[7]) * regr_syy(features[25], features[7])))) END}, {'a': 6, 'b': 25, 'c': CASE WHEN regr_sxx(features[26], features[7]) * regr_syy(features[26], features[7]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[26], features[7]) / sqrt(regr_sxx(features[26], features[7]) * regr_syy(features[26], features[7])))) END}, {'a': 6, 'b': 26, 'c': CASE WHEN regr_sxx(features[27], features[7]) * regr_syy(features[27], features[7]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[27], features[7]) / sqrt(regr_sxx(features[27], features[7]) * regr_syy(features[27], features[7])))) END}, {'a': 6, 'b': 27, 'c': CASE WHEN regr_sxx(features[28], features[7]) * regr_syy(features[28], features[7]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[28], features[7]) / sqrt(regr_sxx(features[28], features[7]) * regr_syy(features[28], features[7])))) END}, {'a': 6, 'b': 28, 'c': CASE WHEN regr_sxx(features[29], features[7]) * regr_syy(features[29], features[7]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[29], features[7]) / sqrt(regr_sxx(features[29], features[7]) * regr_syy(features[29], features[7])))) END}, {'a': 6, 'b': 29, 'c': CASE WHEN regr_sxx(features[30], features[7]) * regr_syy(features[30], features[7]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[30], features[7]) / sqrt(regr_sxx(features[30], features[7]) * regr_syy(features[30], features[7])))) END}, {'a': 6, 'b': 30, 'c': CASE WHEN regr_sxx(features[31], features[7]) * regr_syy(features[31], features[7]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[31], features[7]) / sqrt(regr_sxx(features[31], features[7]) * regr_syy(features[31], features[7])))) END}, {'a': 6, 'b': 31, 'c': CASE WHEN regr_sxx(features[32], features[7]) * regr_syy(features[32], features[7]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[32], features[7]) / sqrt(regr_sxx(features[32], features[7]) * regr_syy(features[32], features[7])))) END}, {'a': 6, 'b': 32, 'c': CASE WHEN regr_sxx(features[33], features[7]) * regr_syy(features[33], features[7]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[33], features[7]) / sqrt(regr_sxx(features[33], features[7]) * regr_syy(features[33], features[7])))) END}, {'a': 6, 'b': 33, 'c': CASE WHEN regr_sxx(features[34], features[7]) * regr_syy(features[34], features[7]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[34], features[7]) / sqrt(regr_sxx(features[34], features[7]) * regr_syy(features[34], features[7])))) END}, {'a': 6, 'b': 34, 'c': CASE WHEN regr_sxx(features[35], features[7]) * regr_syy(features[35], features[7]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[35], features[7]) / sqrt(regr_sxx(features[35], features[7]) * regr_syy(features[35], features[7])))) END}, {'a': 6, 'b': 35, 'c': CASE WHEN regr_sxx(features[36], features[7]) * regr_syy(features[36], features[7]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[36], features[7]) / sqrt(regr_sxx(features[36], features[7]) * regr_syy(features[36], features[7])))) END}, {'a': 6, 'b': 36, 'c': CASE WHEN regr_sxx(features[37], features[7]) * regr_syy(features[37], features[7]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[37], features[7]) / sqrt(regr_sxx(features[37], features[7]) * regr_syy(features[37], features[7])))) END}, {'a': 6, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[7]) * regr_syy(features[38], features[7]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[7]) / sqrt(regr_sxx(features[38], features[7]) * regr_syy(features[38], features[7])))) END}, {'a': 7, 'b': 8, 'c': CASE WHEN regr_sxx(features[9], features[8]) * regr_syy(features[9], features[8]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[9], features[8]) / sqrt(regr_sxx(features[9], features[8]) * regr_syy(features[9], features[8])))) END}, {'a': 7, 'b': 9, 'c': CASE WHEN regr_sxx(features[10], features[8]) * regr_syy(features[10], features[8]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[10], features[8]) / sqrt(regr_sxx(features[10], features[8]) * regr_syy(features[10], features[8])))) END}, {'a': 7, 'b': 10, 'c': CASE WHEN regr_sxx(features[11], features[8]) * regr_syy(features[11], features[8]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[11], features[8]) / sqrt(regr_sxx(features[11], features[8]) * regr_syy(features[11], features[8])))) END}, {'a': 7, 'b': 11, 'c': CASE WHEN regr_sxx(features[12], features[8]) * regr_syy(features[12], features[8]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[12], features[8]) / sqrt(regr_sxx(features[12], features[8]) * regr_syy(features[12], features[8])))) END}, {'a': 7, 'b': 12, 'c': CASE WHEN regr_sxx(features[13], features[8]) * regr_syy(features[13], features[8]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[13], features[8]) / sqrt(regr_sxx(features[13], features[8]) * regr_syy(features[13], features[8])))) END}, {'a': 7, 'b': 13, 'c': CASE WHEN regr_sxx(features[14], features[8]) * regr_syy(features[14], features[8]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[14], features[8]) / sqrt(regr_sxx(features[14], features[8]) * regr_syy(features[14], features[8])))) END}, {'a': 7, 'b': 14, 'c': CASE WHEN regr_sxx(features[15], features[8]) * regr_syy(features[15], features[8]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[15], features[8]) / sqrt(regr_sxx(features[15], features[8]) * regr_syy(features[15], features[8])))) END}, {'a': 7, 'b': 15, 'c': CASE WHEN regr_sxx(features[16], features[8]) * regr_syy(features[16], features[8]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[16], features[8]) / sqrt(regr_sxx(features[16], features[8]) * regr_syy(features[16], features[8])))) END}, {'a': 7, 'b': 16, 'c': CASE WHEN regr_sxx(features[17], features[8]) * regr_syy(features[17], features[8]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[17], features[8]) / sqrt(regr_sxx(features[17], features[8]) * regr_syy(features[17], features[8])))) END}, {'a': 7, 'b': 17, 'c': CASE WHEN regr_sxx(features[18], features[8]) * regr_syy(features[18], features[8]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[18], features[8]) / sqrt(regr_sxx(features[18], features[8]) * regr_syy(features[18], features[8])))) END}, {'a': 7, 'b': 18, 'c': CASE WHEN regr_sxx(features[19], features[8]) * regr_syy(features[19], features[8]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[19], features[8]) / sqrt(regr_sxx(features[19], features[8]) * regr_syy(features[19], features[8])))) END}, {'a': 7, 'b': 19, 'c': CASE WHEN regr_sxx(features[20], features[8]) * regr_syy(features[20], features[8]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[20], features[8]) / sqrt(regr_sxx(features[20], features[8]) * regr_syy(features[20], features[8])))) END}, {'a': 7, 'b': 20, 'c': CASE WHEN regr_sxx(features[21], features[8]) * regr_syy(features[21], features[8]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[21], features[8]) / sqrt(regr_sxx(features[21], features[8]) * regr_syy(features[21], features[8])))) END}, {'a': 7, 'b': 21, 'c': CASE WHEN regr_sxx(features[22], features[8]) * regr_syy(features[22], features[8]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[22], features[8]) / sqrt(regr_sxx(features[22], features[8]) * regr_syy(features[22], features[8])))) END}, {'a': 7, 'b': 22, 'c': CASE WHEN regr_sxx(features[23], features[8]) * regr_syy(features[23], features[8]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[23], features[8]) / sqrt(regr_sxx(features[23], features[8]) * regr_syy(features[23], features[8])))) END}, {'a': 7, 'b': 23, 'c': CASE WHEN regr_sxx(features[24], features[8]) * regr_syy(features[24], features[8]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[24], features[8]) / sqrt(regr_sxx(features[24], features[8]) * regr_syy(features[24], features[8])))) END}, {'a': 7, 'b': 24, 'c': CASE WHEN regr_sxx(features[25], features[8]) * regr_syy(features[25], features[8]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[25], features[8]) / sqrt(regr_sxx(features[25], features[8]) * regr_syy(features[25], features[8])))) END}, {'a': 7, 'b': 25, 'c': CASE WHEN regr_sxx(features[26], features[8]) * regr_syy(features[26], features[8]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[26], features[8]) / sqrt(regr_sxx(features[26], features[8]) * regr_syy(features[26], features[8])))) END}, {'a': 7, 'b': 26, 'c': CASE WHEN regr_sxx(features[27], features[8]) * regr_syy(features[27], features[8]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[27], features[8]) / sqrt(regr_sxx(features[27], features[8]) * regr_syy(features[27], features[8])))) END}, {'a': 7, 'b': 27, 'c': CASE WHEN regr_sxx(features[28], features[8]) * regr_syy(features[28], features[8]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[28], features[8]) / sqrt(regr_sxx(features[28], features[8]) * regr_syy(features[28], features[8])))) END}, {'a': 7, 'b': 28, 'c': CASE WHEN regr_sxx(features[29], features[8]) * regr_syy(features[29], features[8]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[29], features[8]) / sqrt(regr_sxx(features[29], features[8]) * regr_syy(features[29], features[8])))) END}, {'a': 7, 'b': 29, 'c': CASE WHEN regr_sxx(features[30], features[8]) * regr_syy(features[30], features[8]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[30], features[8]) / sqrt(regr_sxx(features[30], features[8]) * regr_syy(features[30], features[8])))) END}, {'a': 7, 'b': 30, 'c': CASE WHEN regr_sxx(features[31], features[8]) * regr_syy(features[31], features[8]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[31], features[8]) / sqrt(regr_sxx(features[31], features[8]) * regr_syy(features[31], features[8])))) END}, {'a': 7, 'b': 31, 'c': CASE WHEN regr_sxx(features[32], features[8]) * regr_syy(features[32], features[8]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[32], features[8]) / sqrt(regr_sxx(features[32], features[8]) * regr_syy(features[32], features[8])))) END}, {'a': 7, 'b': 32, 'c': CASE WHEN regr_sxx(features[33], features[8]) * regr_syy(features[33], features[8]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[33], features[8]) / sqrt(regr_sxx(features[33], features[8]) * regr_syy(features[33], features[8])))) END}, {'a': 7, 'b': 33, 'c': CASE WHEN regr_sxx(features[34], features[8]) * regr_syy(features[34], features[8]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[34], features[8]) / sqrt(regr_sxx(features[34], features[8]) * regr_syy(features[34], features[8])))) END}, {'a': 7, 'b': 34, 'c': CASE WHEN regr_sxx(features[35], features[8]) * regr_syy(features[35], features[8]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[35], features[8]) / sqrt(regr_sxx(features[35], features[8]) * regr_syy(features[35], features[8])))) END}, {'a': 7, 'b': 35, 'c': CASE WHEN regr_sxx(features[36], features[8]) * regr_syy(features[36], features[8]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[36], features[8]) / sqrt(regr_sxx(features[36], features[8]) * regr_syy(features[36], features[8])))) END}, {'a': 7, 'b': 36, 'c': CASE WHEN regr_sxx(features[37], features[8]) * regr_syy(features[37], features[8]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[37], features[8]) / sqrt(regr_sxx(features[37], features[8]) * regr_syy(features[37], features[8])))) END}, {'a': 7, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[8]) * regr_syy(features[38], features[8]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[8]) / sqrt(regr_sxx(features[38], features[8]) * regr_syy(features[38], features[8])))) END}, {'a': 8, 'b': 9, 'c': CASE WHEN regr_sxx(features[10], features[9]) * regr_syy(features[10], features[9]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[10], features[9]) / sqrt(regr_sxx(features[10], features[9]) * regr_syy(features[10], features[9])))) END}, {'a': 8, 'b': 10, 'c': CASE WHEN regr_sxx(features[11], features[9]) * regr_syy(features[11], features[9]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[11], features[9]) / sqrt(regr_sxx(features[11], features[9]) * regr_syy(features[11], features[9])))) END}, {'a': 8, 'b': 11, 'c': CASE WHEN regr_sxx(features[12], features[9]) * regr_syy(features[12], features[9]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[12], features[9]) / sqrt(regr_sxx(features[12], features[9]) * regr_syy(features[12], features[9])))) END}, {'a': 8, 'b': 12, 'c': CASE WHEN regr_sxx(features[13], features[9]) * regr_syy(features[13], features[9]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[13], features[9]) / sqrt(regr_sxx(features[13], features[9]) * regr_syy(features[13], features[9])))) END}, {'a': 8, 'b': 13, 'c': CASE WHEN regr_sxx(features[14], features[9]) * regr_syy(features[14], features[9]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[14], features[9]) / sqrt(regr_sxx(features[14], features[9]) * regr_syy(features[14], features[9])))) END}, {'a': 8, 'b': 14, 'c': CASE WHEN regr_sxx(features[15], features[9]) * regr_syy(features[15], features[9]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[15], features[9]) / sqrt(regr_sxx(features[15], features[9]) * regr_syy(features[15], features[9])))) END}, {'a': 8, 'b': 15, 'c': CASE WHEN regr_sxx(features[16], features[9]) * regr_syy(features[16], features[9]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[16], features[9]) / sqrt(regr_sxx(features[16], features[9]) * regr_syy(features[16], features[9])))) END}, {'a': 8, 'b': 16, 'c': CASE WHEN regr_sxx(features[17], features[9]) * regr_syy(features[17], features[9]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[17], features[9]) / sqrt(regr_sxx(features[17], features[9]) * regr_syy(features[17], features[9])))) END}, {'a': 8, 'b': 17, 'c': CASE WHEN regr_sxx(features[18], features[9]) * regr_syy(features[18], features[9]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[18], features[9]) / sqrt(regr_sxx(features[18], features[9]) * regr_syy(features[18], features[9])))) END}, {'a': 8, 'b': 18, 'c': CASE WHEN regr_sxx(features[19], features[9]) * regr_syy(features[19], features[9]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[19], features[9]) / sqrt(regr_sxx(features[19], features[9]) * regr_syy(features[19], features[9])))) END}, {'a': 8, 'b': 19, 'c': CASE WHEN regr_sxx(features[20], features[9]) * regr_syy(features[20], features[9]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[20], features[9]) / sqrt(regr_sxx(features[20], features[9]) * regr_syy(features[20], features[9])))) END}, {'a': 8, 'b': 20, 'c': CASE WHEN regr_sxx(features[21], features[9]) * regr_syy(features[21], features[9]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[21], features[9]) / sqrt(regr_sxx(features[21], features[9]) * regr_syy(features[21], features[9])))) END}, {'a': 8, 'b': 21, 'c': CASE WHEN regr_sxx(features[22], features[9]) * regr_syy(features[22], features[9]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[22], features[9]) / sqrt(regr_sxx(features[22], features[9]) * regr_syy(features[22], features[9])))) END}, {'a': 8, 'b': 22, 'c': CASE WHEN regr_sxx(features[23], features[9]) * regr_syy(features[23], features[9]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[23], features[9]) / sqrt(regr_sxx(features[23], features[9]) * regr_syy(features[23], features[9])))) END}, {'a': 8, 'b': 23, 'c': CASE WHEN regr_sxx(features[24], features[9]) * regr_syy(features[24], features[9]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[24], features[9]) / sqrt(regr_sxx(features[24], features[9]) * regr_syy(features[24], features[9])))) END}, {'a': 8, 'b': 24, 'c': CASE WHEN regr_sxx(features[25], features[9]) * regr_syy(features[25], features[9]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[25], features[9]) / sqrt(regr_sxx(features[25], features[9]) * regr_syy(features[25], features[9])))) END}, {'a': 8, 'b': 25, 'c': CASE WHEN regr_sxx(features[26], features[9]) * regr_syy(features[26], features[9]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[26], features[9]) / sqrt(regr_sxx(features[26], features[9]) * regr_syy(features[26], features[9])))) END}, {'a': 8, 'b': 26, 'c': CASE WHEN regr_sxx(features[27], features[9]) * regr_syy(features[27], features[9]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[27], features[9]) / sqrt(regr_sxx(features[27], features[9]) * regr_syy(features[27], features[9])))) END}, {'a': 8, 'b': 27, 'c': CASE WHEN regr_sxx(features[28], features[9]) * regr_syy(features[28], features[9]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[28], features[9]) / sqrt(regr_sxx(features[28], features[9]) * regr_syy(features[28], features[9])))) END}, {'a': 8, 'b': 28, 'c': CASE WHEN regr_sxx(features[29], features[9]) * regr_syy(features[29], features[9]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[29], features[9]) / sqrt(regr_sxx(features[29], features[9]) * regr_syy(features[29], features[9])))) END}, {'a': 8, 'b': 29, 'c': CASE WHEN regr_sxx(features[30], features[9]) * regr_syy(features[30], features[9]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[30], features[9]) / sqrt(regr_sxx(features[30], features[9]) * regr_syy(features[30], features[9])))) END}, {'a': 8, 'b': 30, 'c': CASE WHEN regr_sxx(features[31], features[9]) * regr_syy(features[31], features[9]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[31], features[9]) / sqrt(regr_sxx(features[31], features[9]) * regr_syy(features[31], features[9])))) END}, {'a': 8, 'b': 31, 'c': CASE WHEN regr_sxx(features[32], features[9]) * regr_syy(features[32], features[9]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[32], features[9]) / sqrt(regr_sxx(features[32], features[9]) * regr_syy(features[32], features[9])))) END}, {'a': 8, 'b': 32, 'c': CASE WHEN regr_sxx(features[33], features[9]) * regr_syy(features[33], features[9]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[33], features[9]) / sqrt(regr_sxx(features[33], features[9]) * regr_syy(features[33], features[9])))) END}, {'a': 8, 'b': 33, 'c': CASE WHEN regr_sxx(features[34], features[9]) * regr_syy(features[34], features[9]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[34], features[9]) / sqrt(regr_sxx(features[34], features[9]) * regr_syy(features[34], features[9])))) END}, {'a': 8, 'b': 34, 'c': CASE WHEN regr_sxx(features[35], features[9]) * regr_syy(features[35], features[9]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[35], features[9]) / sqrt(regr_sxx(features[35], features[9]) * regr_syy(features[35], features[9])))) END}, {'a': 8, 'b': 35, 'c': CASE WHEN regr_sxx(features[36], features[9]) * regr_syy(features[36], features[9]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[36], features[9]) / sqrt(regr_sxx(features[36], features[9]) * regr_syy(features[36], features[9])))) END}, {'a': 8, 'b': 36, 'c': CASE WHEN regr_sxx(features[37], features[9]) * regr_syy(features[37], features[9]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[37], features[9]) / sqrt(regr_sxx(features[37], features[9]) * regr_syy(features[37], features[9])))) END}, {'a': 8, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[9]) * regr_syy(features[38], features[9]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[9]) / sqrt(regr_sxx(features[38], features[9]) * regr_syy(features[38], features[9])))) END}, {'a': 9, 'b': 10, 'c': CASE WHEN regr_sxx(features[11], features[10]) * regr_syy(features[11], features[10]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[11], features[10]) / sqrt(regr_sxx(features[11], features[10]) * regr_syy(features[11], features[10])))) END}, {'a': 9, 'b': 11, 'c': CASE WHEN regr_sxx(features[12], features[10]) * regr_syy(features[12], features[10]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[12], features[10]) / sqrt(regr_sxx(features[12], features[10]) * regr_syy(features[12], features[10])))) END}, {'a': 9, 'b': 12, 'c': CASE WHEN regr_sxx(features[13], features[10]) * regr_syy(features[13], features[10]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[13], features[10]) / sqrt(regr_sxx(features[13], features[10]) * regr_syy(features[13], features[10])))) END}, {'a': 9, 'b': 13, 'c': CASE WHEN regr_sxx(features[14], features[10]) * regr_syy(features[14], features[10]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[14], features[10]) / sqrt(regr_sxx(features[14], features[10]) * regr_syy(features[14], features[10])))) END}, {'a': 9, 'b': 14, 'c': CASE WHEN regr_sxx(features[15], features[10]) * regr_syy(features[15], features[10]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[15], features[10]) / sqrt(regr_sxx(features[15], features[10]) * regr_syy(features[15], features[10])))) END}, {'a': 9, 'b': 15, 'c': CASE WHEN regr_sxx(features[16], features[10]) * regr_syy(features[16], features[10]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[16], features[10]) / sqrt(regr_sxx(features[16], features[10]) * regr_syy(features[16], features[10])))) END}, {'a': 9, 'b': 16, 'c': CASE WHEN regr_sxx(features[17], features[10]) * regr_syy(features[17], features[10]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[17], features[10]) / sqrt(regr_sxx(features[17], features[10]) * regr_syy(features[17], features[10])))) END}, {'a': 9, 'b': 17, 'c': CASE WHEN regr_sxx(features[18], features[10]) * regr_syy(features[18], features[10]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[18], features[10]) / sqrt(regr_sxx(features[18], features[10]) * regr_syy(features[18], features[10])))) END}, {'a': 9, 'b': 18, 'c': CASE WHEN regr_sxx(features[19], features[10]) * regr_syy(features[19], features[10]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[19], features[10]) / sqrt(regr_sxx(features[19], features[10]) * regr_syy(features[19], features[10])))) END}, {'a': 9, 'b': 19, 'c': CASE WHEN regr_sxx(features[20], features[10]) * regr_syy(features[20], features[10]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[20], features[10]) / sqrt(regr_sxx(features[20], features[10]) * regr_syy(features[20], features[10])))) END}, {'a': 9, 'b': 20, 'c': CASE WHEN regr_sxx(features[21], features[10]) * regr_syy(features[21], features[10]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[21], features[10]) / sqrt(regr_sxx(features[21], features[10]) * regr_syy(features[21], features[10])))) END}, {'a': 9, 'b': 21, 'c': CASE WHEN regr_sxx(features[22], features[10]) * regr_syy(features[22], features[10]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[22], features[10]) / sqrt(regr_sxx(features[22], features[10]) * regr_syy(features[22], features[10])))) END}, {'a': 9, 'b': 22, 'c': CASE WHEN regr_sxx(features[23], features[10]) * regr_syy(features[23], features[10]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[23], features[10]) / sqrt(regr_sxx(features[23], features[10]) * regr_syy(features[23], features[10])))) END}, {'a': 9, 'b': 23, 'c': CASE WHEN regr_sxx(features[24], features[10]) * regr_syy(features[24], features[10]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[24], features[10]) / sqrt(regr_sxx(features[24], features[10]) * regr_syy(features[24], features[10])))) END}, {'a': 9, 'b': 24, 'c': CASE WHEN regr_sxx(features[25], features[10]) * regr_syy(features[25], features[10]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[25], features[10]) / sqrt(regr_sxx(features[25], features[10]) * regr_syy(features[25], features[10])))) END}, {'a': 9, 'b': 25, 'c': CASE WHEN regr_sxx(features[26], features[10]) * regr_syy(features[26], features[10]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[26], features[10]) / sqrt(regr_sxx(features[26], features[10]) * regr_syy(features[26], features[10])))) END}, {'a': 9, 'b': 26, 'c': CASE WHEN regr_sxx(features[27], features[10]) * regr_syy(features[27], features[10]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[27], features[10]) / sqrt(regr_sxx(features[27], features[10]) * regr_syy(features[27], features[10])))) END}, {'a': 9, 'b': 27, 'c': CASE WHEN regr_sxx(features[28], features[10]) * regr_syy(features[28], features[10]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[28], features[10]) / sqrt(regr_sxx(features[28], features[10]) * regr_syy(features[28], features[10])))) END}, {'a': 9, 'b': 28, 'c': CASE WHEN regr_sxx(features[29], features[10]) * regr_syy(features[29], features[10]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[29], features[10]) / sqrt(regr_sxx(features[29], features[10]) * regr_syy(features[29], features[10])))) END}, {'a': 9, 'b': 29, 'c': CASE WHEN regr_sxx(features[30], features[10]) * regr_syy(features[30], features[10]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[30], features[10]) / sqrt(regr_sxx(features[30], features[10]) * regr_syy(features[30], features[10])))) END}, {'a': 9, 'b': 30, 'c': CASE WHEN regr_sxx(features[31], features[10]) * regr_syy(features[31], features[10]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[31], features[10]) / sqrt(regr_sxx(features[31], features[10]) * regr_syy(features[31], features[10])))) END}, {'a': 9, 'b': 31, 'c': CASE WHEN regr_sxx(features[32], features[10]) * regr_syy(features[32], features[10]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[32], features[10]) / sqrt(regr_sxx(features[32], features[10]) * regr_syy(features[32], features[10])))) END}, {'a': 9, 'b': 32, 'c': CASE WHEN regr_sxx(features[33], features[10]) * regr_syy(features[33], features[10]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[33], features[10]) / sqrt(regr_sxx(features[33], features[10]) * regr_syy(features[33], features[10])))) END}, {'a': 9, 'b': 33, 'c': CASE WHEN regr_sxx(features[34], features[10]) * regr_syy(features[34], features[10]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[34], features[10]) / sqrt(regr_sxx(features[34], features[10]) * regr_syy(features[34], features[10])))) END}, {'a': 9, 'b': 34, 'c': CASE WHEN regr_sxx(features[35], features[10]) * regr_syy(features[35], features[10]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[35], features[10]) / sqrt(regr_sxx(features[35], features[10]) * regr_syy(features[35], features[10])))) END}, {'a': 9, 'b': 35, 'c': CASE WHEN regr_sxx(features[36], features[10]) * regr_syy(features[36], features[10]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[36], features[10]) / sqrt(regr_sxx(features[36], features[10]) * regr_syy(features[36], features[10])))) END}, {'a': 9, 'b': 36, 'c': CASE WHEN regr_sxx(features[37], features[10]) * regr_syy(features[37], features[10]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[37], features[10]) / sqrt(regr_sxx(features[37], features[10]) * regr_syy(features[37], features[10])))) END}, {'a': 9, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[10]) * regr_syy(features[38], features[10]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[10]) / sqrt(regr_sxx(features[38], features[10]) * regr_syy(features[38], features[10])))) END}, {'a': 10, 'b': 11, 'c': CASE WHEN regr_sxx(features[12], features[11]) * regr_syy(features[12], features[11]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[12], features[11]) / sqrt(regr_sxx(features[12], features[11]) * regr_syy(features[12], features[11])))) END}, {'a': 10, 'b': 12, 'c': CASE WHEN regr_sxx(features[13], features[11]) * regr_syy(features[13], features[11]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[13], features[11]) / sqrt(regr_sxx(features[13], features[11]) * regr_syy(features[13], features[11])))) END}, {'a': 10, 'b': 13, 'c': CASE WHEN regr_sxx(features[14], features[11]) * regr_syy(features[14], features[11]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[14], features[11]) / sqrt(regr_sxx(features[14], features[11]) * regr_syy(features[14], features[11])))) END}, {'a': 10, 'b': 14, 'c': CASE WHEN regr_sxx(features[15], features[11]) * regr_syy(features[15], features[11]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[15], features[11]) / sqrt(regr_sxx(features[15], features[11]) * regr_syy(features[15], features[11])))) END}, {'a': 10, 'b': 15, 'c': CASE WHEN regr_sxx(features[16], features[11]) * regr_syy(features[16], features[11]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[16], features[11]) / sqrt(regr_sxx(features[16], features[11]) * regr_syy(features[16], features[11])))) END}, {'a': 10, 'b': 16, 'c': CASE WHEN regr_sxx(features[17], features[11]) * regr_syy(features[17], features[11]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[17], features[11]) / sqrt(regr_sxx(features[17], features[11]) * regr_syy(features[17], features[11])))) END}, {'a': 10, 'b': 17, 'c': CASE WHEN regr_sxx(features[18], features[11]) * regr_syy(features[18], features[11]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[18], features[11]) / sqrt(regr_sxx(features[18], features[11]) * regr_syy(features[18], features[11])))) END}, {'a': 10, 'b': 18, 'c': CASE WHEN regr_sxx(features[19], features[11]) * regr_syy(features[19], features[11]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[19], features[11]) / sqrt(regr_sxx(features[19], features[11]) * regr_syy(features[19], features[11])))) END}, {'a': 10, 'b': 19, 'c': CASE WHEN regr_sxx(features[20], features[11]) * regr_syy(features[20], features[11]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[20], features[11]) / sqrt(regr_sxx(features[20], features[11]) * regr_syy(features[20], features[11])))) END}, {'a': 10, 'b': 20, 'c': CASE WHEN regr_sxx(features[21], features[11]) * regr_syy(features[21], features[11]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[21], features[11]) / sqrt(regr_sxx(features[21], features[11]) * regr_syy(features[21], features[11])))) END}, {'a': 10, 'b': 21, 'c': CASE WHEN regr_sxx(features[22], features[11]) * regr_syy(features[22], features[11]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[22], features[11]) / sqrt(regr_sxx(features[22], features[11]) * regr_syy(features[22], features[11])))) END}, {'a': 10, 'b': 22, 'c': CASE WHEN regr_sxx(features[23], features[11]) * regr_syy(features[23], features[11]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[23], features[11]) / sqrt(regr_sxx(features[23], features[11]) * regr_syy(features[23], features[11])))) END}, {'a': 10, 'b': 23, 'c': CASE WHEN regr_sxx(features[24], features[11]) * regr_syy(features[24], features[11]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[24], features[11]) / sqrt(regr_sxx(features[24], features[11]) * regr_syy(features[24], features[11])))) END}, {'a': 10, 'b': 24, 'c': CASE WHEN regr_sxx(features[25], features[11]) * regr_syy(features[25], features[11]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[25], features[11]) / sqrt(regr_sxx(features[25], features[11]) * regr_syy(features[25], features[11])))) END}, {'a': 10, 'b': 25, 'c': CASE WHEN regr_sxx(features[26], features[11]) * regr_syy(features[26], features[11]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[26], features[11]) / sqrt(regr_sxx(features[26], features[11]) * regr_syy(features[26], features[11])))) END}, {'a': 10, 'b': 26, 'c': CASE WHEN regr_sxx(features[27], features[11]) * regr_syy(features[27], features[11]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[27], features[11]) / sqrt(regr_sxx(features[27], features[11]) * regr_syy(features[27], features[11])))) END}, {'a': 10, 'b': 27, 'c': CASE WHEN regr_sxx(features[28], features[11]) * regr_syy(features[28], features[11]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[28], features[11]) / sqrt(regr_sxx(features[28], features[11]) * regr_syy(features[28], features[11])))) END}, {'a': 10, 'b': 28, 'c': CASE WHEN regr_sxx(features[29], features[11]) * regr_syy(features[29], features[11]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[29], features[11]) / sqrt(regr_sxx(features[29], features[11]) * regr_syy(features[29], features[11])))) END}, {'a': 10, 'b': 29, 'c': CASE WHEN regr_sxx(features[30], features[11]) * regr_syy(features[30], features[11]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[30], features[11]) / sqrt(regr_sxx(features[30], features[11]) * regr_syy(features[30], features[11])))) END}, {'a': 10, 'b': 30, 'c': CASE WHEN regr_sxx(features[31], features[11]) * regr_syy(features[31], features[11]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[31], features[11]) / sqrt(regr_sxx(features[31], features[11]) * regr_syy(features[31], features[11])))) END}, {'a': 10, 'b': 31, 'c': CASE WHEN regr_sxx(features[32], features[11]) * regr_syy(features[32], features[11]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[32], features[11]) / sqrt(regr_sxx(features[32], features[11]) * regr_syy(features[32], features[11])))) END}, {'a': 10, 'b': 32, 'c': CASE WHEN regr_sxx(features[33], features[11]) * regr_syy(features[33], features[11]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[33], features[11]) / sqrt(regr_sxx(features[33], features[11]) * regr_syy(features[33], features[11])))) END}, {'a': 10, 'b': 33, 'c': CASE WHEN regr_sxx(features[34], features[11]) * regr_syy(features[34], features[11]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[34], features[11]) / sqrt(regr_sxx(features[34], features[11]) * regr_syy(features[34], features[11])))) END}, {'a': 10, 'b': 34, 'c': CASE WHEN regr_sxx(features[35], features[11]) * regr_syy(features[35], features[11]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[35], features[11]) / sqrt(regr_sxx(features[35], features[11]) * regr_syy(features[35], features[11])))) END}, {'a': 10, 'b': 35, 'c': CASE WHEN regr_sxx(features[36], features[11]) * regr_syy(features[36], features[11]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[36], features[11]) / sqrt(regr_sxx(features[36], features[11]) * regr_syy(features[36], features[11])))) END}, {'a': 10, 'b': 36, 'c': CASE WHEN regr_sxx(features[37], features[11]) * regr_syy(features[37], features[11]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[37], features[11]) / sqrt(regr_sxx(features[37], features[11]) * regr_syy(features[37], features[11])))) END}, {'a': 10, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[11]) * regr_syy(features[38], features[11]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[11]) / sqrt(regr_sxx(features[38], features[11]) * regr_syy(features[38], features[11])))) END}, {'a': 11, 'b': 12, 'c': CASE WHEN regr_sxx(features[13], features[12]) * regr_syy(features[13], features[12]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[13], features[12]) / sqrt(regr_sxx(features[13], features[12]) * regr_syy(features[13], features[12])))) END}, {'a': 11, 'b': 13, 'c': CASE WHEN regr_sxx(features[14], features[12]) * regr_syy(features[14], features[12]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[14], features[12]) / sqrt(regr_sxx(features[14], features[12]) * regr_syy(features[14], features[12])))) END}, {'a': 11, 'b': 14, 'c': CASE WHEN regr_sxx(features[15], features[12]) * regr_syy(features[15], features[12]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[15], features[12]) / sqrt(regr_sxx(features[15], features[12]) * regr_syy(features[15], features[12])))) END}, {'a': 11, 'b': 15, 'c': CASE WHEN regr_sxx(features[16], features[12]) * regr_syy(features[16], features[12]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[16], features[12]) / sqrt(regr_sxx(features[16], features[12]) * regr_syy(features[16], features[12])))) END}, {'a': 11, 'b': 16, 'c': CASE WHEN regr_sxx(features[17], features[12]) * regr_syy(features[17], features[12]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[17], features[12]) / sqrt(regr_sxx(features[17], features[12]) * regr_syy(features[17], features[12])))) END}, {'a': 11, 'b': 17, 'c': CASE WHEN regr_sxx(features[18], features[12]) * regr_syy(features[18], features[12]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[18], features[12]) / sqrt(regr_sxx(features[18], features[12]) * regr_syy(features[18], features[12])))) END}, {'a': 11, 'b': 18, 'c': CASE WHEN regr_sxx(features[19], features[12]) * regr_syy(features[19], features[12]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[19], features[12]) / sqrt(regr_sxx(features[19], features[12]) * regr_syy(features[19], features[12])))) END}, {'a': 11, 'b': 19, 'c': CASE WHEN regr_sxx(features[20], features[12]) * regr_syy(features[20], features[12]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[20], features[12]) / sqrt(regr_sxx(features[20], features[12]) * regr_syy(features[20], features[12])))) END}, {'a': 11, 'b': 20, 'c': CASE WHEN regr_sxx(features[21], features[12]) * regr_syy(features[21], features[12]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[21], features[12]) / sqrt(regr_sxx(features[21], features[12]) * regr_syy(features[21], features[12])))) END}, {'a': 11, 'b': 21, 'c': CASE WHEN regr_sxx(features[22], features[12]) * regr_syy(features[22], features[12]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[22], features[12]) / sqrt(regr_sxx(features[22], features[12]) * regr_syy(features[22], features[12])))) END}, {'a': 11, 'b': 22, 'c': CASE WHEN regr_sxx(features[23], features[12]) * regr_syy(features[23], features[12]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[23], features[12]) / sqrt(regr_sxx(features[23], features[12]) * regr_syy(features[23], features[12])))) END}, {'a': 11, 'b': 23, 'c': CASE WHEN regr_sxx(features[24], features[12]) * regr_syy(features[24], features[12]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[24], features[12]) / sqrt(regr_sxx(features[24], features[12]) * regr_syy(features[24], features[12])))) END}, {'a': 11, 'b': 24, 'c': CASE WHEN regr_sxx(features[25], features[12]) * regr_syy(features[25], features[12]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[25], features[12]) / sqrt(regr_sxx(features[25], features[12]) * regr_syy(features[25], features[12])))) END}, {'a': 11, 'b': 25, 'c': CASE WHEN regr_sxx(features[26], features[12]) * regr_syy(features[26], features[12]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[26], features[12]) / sqrt(regr_sxx(features[26], features[12]) * regr_syy(features[26], features[12])))) END}, {'a': 11, 'b': 26, 'c': CASE WHEN regr_sxx(features[27], features[12]) * regr_syy(features[27], features[12]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[27], features[12]) / sqrt(regr_sxx(features[27], features[12]) * regr_syy(features[27], features[12])))) END}, {'a': 11, 'b': 27, 'c': CASE WHEN regr_sxx(features[28], features[12]) * regr_syy(features[28], features[12]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[28], features[12]) / sqrt(regr_sxx(features[28], features[12]) * regr_syy(features[28], features[12])))) END}, {'a': 11, 'b': 28, 'c': CASE WHEN regr_sxx(features[29], features[12]) * regr_syy(features[29], features[12]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[29], features[12]) / sqrt(regr_sxx(features[29], features[12]) * regr_syy(features[29], features[12])))) END}, {'a': 11, 'b': 29, 'c': CASE WHEN regr_sxx(features[30], features[12]) * regr_syy(features[30], features[12]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[30], features[12]) / sqrt(regr_sxx(features[30], features[12]) * regr_syy(features[30], features[12])))) END}, {'a': 11, 'b': 30, 'c': CASE WHEN regr_sxx(features[31], features[12]) * regr_syy(features[31], features[12]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[31], features[12]) / sqrt(regr_sxx(features[31], features[12]) * regr_syy(features[31], features[12])))) END}, {'a': 11, 'b': 31, 'c': CASE WHEN regr_sxx(features[32], features[12]) * regr_syy(features[32], features[12]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[32], features[12]) / sqrt(regr_sxx(features[32], features[12]) * regr_syy(features[32], features[12])))) END}, {'a': 11, 'b': 32, 'c': CASE WHEN regr_sxx(features[33], features[12]) * regr_syy(features[33], features[12]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[33], features[12]) / sqrt(regr_sxx(features[33], features[12]) * regr_syy(features[33], features[12])))) END}, {'a': 11, 'b': 33, 'c': CASE WHEN regr_sxx(features[34], features[12]) * regr_syy(features[34], features[12]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[34], features[12]) / sqrt(regr_sxx(features[34], features[12]) * regr_syy(features[34], features[12])))) END}, {'a': 11, 'b': 34, 'c': CASE WHEN regr_sxx(features[35], features[12]) * regr_syy(features[35], features[12]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[35], features[12]) / sqrt(regr_sxx(features[35], features[12]) * regr_syy(features[35], features[12])))) END}, {'a': 11, 'b': 35, 'c': CASE WHEN regr_sxx(features[36], features[12]) * regr_syy(features[36], features[12]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[36], features[12]) / sqrt(regr_sxx(features[36], features[12]) * regr_syy(features[36], features[12])))) END}, {'a': 11, 'b': 36, 'c': CASE WHEN regr_sxx(features[37], features[12]) * regr_syy(features[37], features[12]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[37], features[12]) / sqrt(regr_sxx(features[37], features[12]) * regr_syy(features[37], features[12])))) END}, {'a': 11, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[12]) * regr_syy(features[38], features[12]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[12]) / sqrt(regr_sxx(features[38], features[12]) * regr_syy(features[38], features[12])))) END}, {'a': 12, 'b': 13, 'c': CASE WHEN regr_sxx(features[14], features[13]) * regr_syy(features[14], features[13]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[14], features[13]) / sqrt(regr_sxx(features[14], features[13]) * regr_syy(features[14], features[13])))) END}, {'a': 12, 'b': 14, 'c': CASE WHEN regr_sxx(features[15], features[13]) * regr_syy(features[15], features[13]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[15], features[13]) / sqrt(regr_sxx(features[15], features[13]) * regr_syy(features[15], features[13])))) END}, {'a': 12, 'b': 15, 'c': CASE WHEN regr_sxx(features[16], features[13]) * regr_syy(features[16], features[13]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[16], features[13]) / sqrt(regr_sxx(features[16], features[13]) * regr_syy(features[16], features[13])))) END}, {'a': 12, 'b': 16, 'c': CASE WHEN regr_sxx(features[17], features[13]) * regr_syy(features[17], features[13]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[17], features[13]) / sqrt(regr_sxx(features[17], features[13]) * regr_syy(features[17], features[13])))) END}, {'a': 12, 'b': 17, 'c': CASE WHEN regr_sxx(features[18], features[13]) * regr_syy(features[18], features[13]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[18], features[13]) / sqrt(regr_sxx(features[18], features[13]) * regr_syy(features[18], features[13])))) END}, {'a': 12, 'b': 18, 'c': CASE WHEN regr_sxx(features[19], features[13]) * regr_syy(features[19], features[13]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[19], features[13]) / sqrt(regr_sxx(features[19], features[13]) * regr_syy(features[19], features[13])))) END}, {'a': 12, 'b': 19, 'c': CASE WHEN regr_sxx(features[20], features[13]) * regr_syy(features[20], features[13]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[20], features[13]) / sqrt(regr_sxx(features[20], features[13]) * regr_syy(features[20], features[13])))) END}, {'a': 12, 'b': 20, 'c': CASE WHEN regr_sxx(features[21], features[13]) * regr_syy(features[21], features[13]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[21], features[13]) / sqrt(regr_sxx(features[21], features[13]) * regr_syy(features[21], features[13])))) END}, {'a': 12, 'b': 21, 'c': CASE WHEN regr_sxx(features[22], features[13]) * regr_syy(features[22], features[13]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[22], features[13]) / sqrt(regr_sxx(features[22], features[13]) * regr_syy(features[22], features[13])))) END}, {'a': 12, 'b': 22, 'c': CASE WHEN regr_sxx(features[23], features[13]) * regr_syy(features[23], features[13]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[23], features[13]) / sqrt(regr_sxx(features[23], features[13]) * regr_syy(features[23], features[13])))) END}, {'a': 12, 'b': 23, 'c': CASE WHEN regr_sxx(features[24], features[13]) * regr_syy(features[24], features[13]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[24], features[13]) / sqrt(regr_sxx(features[24], features[13]) * regr_syy(features[24], features[13])))) END}, {'a': 12, 'b': 24, 'c': CASE WHEN regr_sxx(features[25], features[13]) * regr_syy(features[25], features[13]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[25], features[13]) / sqrt(regr_sxx(features[25], features[13]) * regr_syy(features[25], features[13])))) END}, {'a': 12, 'b': 25, 'c': CASE WHEN regr_sxx(features[26], features[13]) * regr_syy(features[26], features[13]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[26], features[13]) / sqrt(regr_sxx(features[26], features[13]) * regr_syy(features[26], features[13])))) END}, {'a': 12, 'b': 26, 'c': CASE WHEN regr_sxx(features[27], features[13]) * regr_syy(features[27], features[13]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[27], features[13]) / sqrt(regr_sxx(features[27], features[13]) * regr_syy(features[27], features[13])))) END}, {'a': 12, 'b': 27, 'c': CASE WHEN regr_sxx(features[28], features[13]) * regr_syy(features[28], features[13]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[28], features[13]) / sqrt(regr_sxx(features[28], features[13]) * regr_syy(features[28], features[13])))) END}, {'a': 12, 'b': 28, 'c': CASE WHEN regr_sxx(features[29], features[13]) * regr_syy(features[29], features[13]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[29], features[13]) / sqrt(regr_sxx(features[29], features[13]) * regr_syy(features[29], features[13])))) END}, {'a': 12, 'b': 29, 'c': CASE WHEN regr_sxx(features[30], features[13]) * regr_syy(features[30], features[13]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[30], features[13]) / sqrt(regr_sxx(features[30], features[13]) * regr_syy(features[30], features[13])))) END}, {'a': 12, 'b': 30, 'c': CASE WHEN regr_sxx(features[31], features[13]) * regr_syy(features[31], features[13]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[31], features[13]) / sqrt(regr_sxx(features[31], features[13]) * regr_syy(features[31], features[13])))) END}, {'a': 12, 'b': 31, 'c': CASE WHEN regr_sxx(features[32], features[13]) * regr_syy(features[32], features[13]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[32], features[13]) / sqrt(regr_sxx(features[32], features[13]) * regr_syy(features[32], features[13])))) END}, {'a': 12, 'b': 32, 'c': CASE WHEN regr_sxx(features[33], features[13]) * regr_syy(features[33], features[13]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[33], features[13]) / sqrt(regr_sxx(features[33], features[13]) * regr_syy(features[33], features[13])))) END}, {'a': 12, 'b': 33, 'c': CASE WHEN regr_sxx(features[34], features[13]) * regr_syy(features[34], features[13]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[34], features[13]) / sqrt(regr_sxx(features[34], features[13]) * regr_syy(features[34], features[13])))) END}, {'a': 12, 'b': 34, 'c': CASE WHEN regr_sxx(features[35], features[13]) * regr_syy(features[35], features[13]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[35], features[13]) / sqrt(regr_sxx(features[35], features[13]) * regr_syy(features[35], features[13])))) END}, {'a': 12, 'b': 35, 'c': CASE WHEN regr_sxx(features[36], features[13]) * regr_syy(features[36], features[13]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[36], features[13]) / sqrt(regr_sxx(features[36], features[13]) * regr_syy(features[36], features[13])))) END}, {'a': 12, 'b': 36, 'c': CASE WHEN regr_sxx(features[37], features[13]) * regr_syy(features[37], features[13]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[37], features[13]) / sqrt(regr_sxx(features[37], features[13]) * regr_syy(features[37], features[13])))) END}, {'a': 12, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[13]) * regr_syy(features[38], features[13]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[13]) / sqrt(regr_sxx(features[38], features[13]) * regr_syy(features[38], features[13])))) END}, {'a': 13, 'b': 14, 'c': CASE WHEN regr_sxx(features[15], features[14]) * regr_syy(features[15], features[14]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[15], features[14]) / sqrt(regr_sxx(features[15], features[14]) * regr_syy(features[15], features[14])))) END}, {'a': 13, 'b': 15, 'c': CASE WHEN regr_sxx(features[16], features[14]) * regr_syy(features[16], features[14]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[16], features[14]) / sqrt(regr_sxx(features[16], features[14]) * regr_syy(features[16], features[14])))) END}, {'a': 13, 'b': 16, 'c': CASE WHEN regr_sxx(features[17], features[14]) * regr_syy(features[17], features[14]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[17], features[14]) / sqrt(regr_sxx(features[17], features[14]) * regr_syy(features[17], features[14])))) END}, {'a': 13, 'b': 17, 'c': CASE WHEN regr_sxx(features[18], features[14]) * regr_syy(features[18], features[14]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[18], features[14]) / sqrt(regr_sxx(features[18], features[14]) * regr_syy(features[18], features[14])))) END}, {'a': 13, 'b': 18, 'c': CASE WHEN regr_sxx(features[19], features[14]) * regr_syy(features[19], features[14]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[19], features[14]) / sqrt(regr_sxx(features[19], features[14]) * regr_syy(features[19], features[14])))) END}, {'a': 13, 'b': 19, 'c': CASE WHEN regr_sxx(features[20], features[14]) * regr_syy(features[20], features[14]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[20], features[14]) / sqrt(regr_sxx(features[20], features[14]) * regr_syy(features[20], features[14])))) END}, {'a': 13, 'b': 20, 'c': CASE WHEN regr_sxx(features[21], features[14]) * regr_syy(features[21], features[14]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[21], features[14]) / sqrt(regr_sxx(features[21], features[14]) * regr_syy(features[21], features[14])))) END}, {'a': 13, 'b': 21, 'c': CASE WHEN regr_sxx(features[22], features[14]) * regr_syy(features[22], features[14]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[22], features[14]) / sqrt(regr_sxx(features[22], features[14]) * regr_syy(features[22], features[14])))) END}, {'a': 13, 'b': 22, 'c': CASE WHEN regr_sxx(features[23], features[14]) * regr_syy(features[23], features[14]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[23], features[14]) / sqrt(regr_sxx(features[23], features[14]) * regr_syy(features[23], features[14])))) END}, {'a': 13, 'b': 23, 'c': CASE WHEN regr_sxx(features[24], features[14]) * regr_syy(features[24], features[14]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[24], features[14]) / sqrt(regr_sxx(features[24], features[14]) * regr_syy(features[24], features[14])))) END}, {'a': 13, 'b': 24, 'c': CASE WHEN regr_sxx(features[25], features[14]) * regr_syy(features[25], features[14]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[25], features[14]) / sqrt(regr_sxx(features[25], features[14]) * regr_syy(features[25], features[14])))) END}, {'a': 13, 'b': 25, 'c': CASE WHEN regr_sxx(features[26], features[14]) * regr_syy(features[26], features[14]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[26], features[14]) / sqrt(regr_sxx(features[26], features[14]) * regr_syy(features[26], features[14])))) END}, {'a': 13, 'b': 26, 'c': CASE WHEN regr_sxx(features[27], features[14]) * regr_syy(features[27], features[14]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[27], features[14]) / sqrt(regr_sxx(features[27], features[14]) * regr_syy(features[27], features[14])))) END}, {'a': 13, 'b': 27, 'c': CASE WHEN regr_sxx(features[28], features[14]) * regr_syy(features[28], features[14]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[28], features[14]) / sqrt(regr_sxx(features[28], features[14]) * regr_syy(features[28], features[14])))) END}, {'a': 13, 'b': 28, 'c': CASE WHEN regr_sxx(features[29], features[14]) * regr_syy(features[29], features[14]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[29], features[14]) / sqrt(regr_sxx(features[29], features[14]) * regr_syy(features[29], features[14])))) END}, {'a': 13, 'b': 29, 'c': CASE WHEN regr_sxx(features[30], features[14]) * regr_syy(features[30], features[14]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[30], features[14]) / sqrt(regr_sxx(features[30], features[14]) * regr_syy(features[30], features[14])))) END}, {'a': 13, 'b': 30, 'c': CASE WHEN regr_sxx(features[31], features[14]) * regr_syy(features[31], features[14]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[31], features[14]) / sqrt(regr_sxx(features[31], features[14]) * regr_syy(features[31], features[14])))) END}, {'a': 13, 'b': 31, 'c': CASE WHEN regr_sxx(features[32], features[14]) * regr_syy(features[32], features[14]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[32], features[14]) / sqrt(regr_sxx(features[32], features[14]) * regr_syy(features[32], features[14])))) END}, {'a': 13, 'b': 32, 'c': CASE WHEN regr_sxx(features[33], features[14]) * regr_syy(features[33], features[14]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[33], features[14]) / sqrt(regr_sxx(features[33], features[14]) * regr_syy(features[33], features[14])))) END}, {'a': 13, 'b': 33, 'c': CASE WHEN regr_sxx(features[34], features[14]) * regr_syy(features[34], features[14]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[34], features[14]) / sqrt(regr_sxx(features[34], features[14]) * regr_syy(features[34], features[14])))) END}, {'a': 13, 'b': 34, 'c': CASE WHEN regr_sxx(features[35], features[14]) * regr_syy(features[35], features[14]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[35], features[14]) / sqrt(regr_sxx(features[35], features[14]) * regr_syy(features[35], features[14])))) END}, {'a': 13, 'b': 35, 'c': CASE WHEN regr_sxx(features[36], features[14]) * regr_syy(features[36], features[14]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[36], features[14]) / sqrt(regr_sxx(features[36], features[14]) * regr_syy(features[36], features[14])))) END}, {'a': 13, 'b': 36, 'c': CASE WHEN regr_sxx(features[37], features[14]) * regr_syy(features[37], features[14]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[37], features[14]) / sqrt(regr_sxx(features[37], features[14]) * regr_syy(features[37], features[14])))) END}, {'a': 13, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[14]) * regr_syy(features[38], features[14]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[14]) / sqrt(regr_sxx(features[38], features[14]) * regr_syy(features[38], features[14])))) END}, {'a': 14, 'b': 15, 'c': CASE WHEN regr_sxx(features[16], features[15]) * regr_syy(features[16], features[15]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[16], features[15]) / sqrt(regr_sxx(features[16], features[15]) * regr_syy(features[16], features[15])))) END}, {'a': 14, 'b': 16, 'c': CASE WHEN regr_sxx(features[17], features[15]) * regr_syy(features[17], features[15]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[17], features[15]) / sqrt(regr_sxx(features[17], features[15]) * regr_syy(features[17], features[15])))) END}, {'a': 14, 'b': 17, 'c': CASE WHEN regr_sxx(features[18], features[15]) * regr_syy(features[18], features[15]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[18], features[15]) / sqrt(regr_sxx(features[18], features[15]) * regr_syy(features[18], features[15])))) END}, {'a': 14, 'b': 18, 'c': CASE WHEN regr_sxx(features[19], features[15]) * regr_syy(features[19], features[15]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[19], features[15]) / sqrt(regr_sxx(features[19], features[15]) * regr_syy(features[19], features[15])))) END}, {'a': 14, 'b': 19, 'c': CASE WHEN regr_sxx(features[20], features[15]) * regr_syy(features[20], features[15]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[20], features[15]) / sqrt(regr_sxx(features[20], features[15]) * regr_syy(features[20], features[15])))) END}, {'a': 14, 'b': 20, 'c': CASE WHEN regr_sxx(features[21], features[15]) * regr_syy(features[21], features[15]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[21], features[15]) / sqrt(regr_sxx(features[21], features[15]) * regr_syy(features[21], features[15])))) END}, {'a': 14, 'b': 21, 'c': CASE WHEN regr_sxx(features[22], features[15]) * regr_syy(features[22], features[15]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[22], features[15]) / sqrt(regr_sxx(features[22], features[15]) * regr_syy(features[22], features[15])))) END}, {'a': 14, 'b': 22, 'c': CASE WHEN regr_sxx(features[23], features[15]) * regr_syy(features[23], features[15]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[23], features[15]) / sqrt(regr_sxx(features[23], features[15]) * regr_syy(features[23], features[15])))) END}, {'a': 14, 'b': 23, 'c': CASE WHEN regr_sxx(features[24], features[15]) * regr_syy(features[24], features[15]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[24], features[15]) / sqrt(regr_sxx(features[24], features[15]) * regr_syy(features[24], features[15])))) END}, {'a': 14, 'b': 24, 'c': CASE WHEN regr_sxx(features[25], features[15]) * regr_syy(features[25], features[15]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[25], features[15]) / sqrt(regr_sxx(features[25], features[15]) * regr_syy(features[25], features[15])))) END}, {'a': 14, 'b': 25, 'c': CASE WHEN regr_sxx(features[26], features[15]) * regr_syy(features[26], features[15]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[26], features[15]) / sqrt(regr_sxx(features[26], features[15]) * regr_syy(features[26], features[15])))) END}, {'a': 14, 'b': 26, 'c': CASE WHEN regr_sxx(features[27], features[15]) * regr_syy(features[27], features[15]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[27], features[15]) / sqrt(regr_sxx(features[27], features[15]) * regr_syy(features[27], features[15])))) END}, {'a': 14, 'b': 27, 'c': CASE WHEN regr_sxx(features[28], features[15]) * regr_syy(features[28], features[15]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[28], features[15]) / sqrt(regr_sxx(features[28], features[15]) * regr_syy(features[28], features[15])))) END}, {'a': 14, 'b': 28, 'c': CASE WHEN regr_sxx(features[29], features[15]) * regr_syy(features[29], features[15]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[29], features[15]) / sqrt(regr_sxx(features[29], features[15]) * regr_syy(features[29], features[15])))) END}, {'a': 14, 'b': 29, 'c': CASE WHEN regr_sxx(features[30], features[15]) * regr_syy(features[30], features[15]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[30], features[15]) / sqrt(regr_sxx(features[30], features[15]) * regr_syy(features[30], features[15])))) END}, {'a': 14, 'b': 30, 'c': CASE WHEN regr_sxx(features[31], features[15]) * regr_syy(features[31], features[15]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[31], features[15]) / sqrt(regr_sxx(features[31], features[15]) * regr_syy(features[31], features[15])))) END}, {'a': 14, 'b': 31, 'c': CASE WHEN regr_sxx(features[32], features[15]) * regr_syy(features[32], features[15]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[32], features[15]) / sqrt(regr_sxx(features[32], features[15]) * regr_syy(features[32], features[15])))) END}, {'a': 14, 'b': 32, 'c': CASE WHEN regr_sxx(features[33], features[15]) * regr_syy(features[33], features[15]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[33], features[15]) / sqrt(regr_sxx(features[33], features[15]) * regr_syy(features[33], features[15])))) END}, {'a': 14, 'b': 33, 'c': CASE WHEN regr_sxx(features[34], features[15]) * regr_syy(features[34], features[15]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[34], features[15]) / sqrt(regr_sxx(features[34], features[15]) * regr_syy(features[34], features[15])))) END}, {'a': 14, 'b': 34, 'c': CASE WHEN regr_sxx(features[35], features[15]) * regr_syy(features[35], features[15]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[35], features[15]) / sqrt(regr_sxx(features[35], features[15]) * regr_syy(features[35], features[15])))) END}, {'a': 14, 'b': 35, 'c': CASE WHEN regr_sxx(features[36], features[15]) * regr_syy(features[36], features[15]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[36], features[15]) / sqrt(regr_sxx(features[36], features[15]) * regr_syy(features[36], features[15])))) END}, {'a': 14, 'b': 36, 'c': CASE WHEN regr_sxx(features[37], features[15]) * regr_syy(features[37], features[15]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[37], features[15]) / sqrt(regr_sxx(features[37], features[15]) * regr_syy(features[37], features[15])))) END}, {'a': 14, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[15]) * regr_syy(features[38], features[15]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[15]) / sqrt(regr_sxx(features[38], features[15]) * regr_syy(features[38], features[15])))) END}, {'a': 15, 'b': 16, 'c': CASE WHEN regr_sxx(features[17], features[16]) * regr_syy(features[17], features[16]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[17], features[16]) / sqrt(regr_sxx(features[17], features[16]) * regr_syy(features[17], features[16])))) END}, {'a': 15, 'b': 17, 'c': CASE WHEN regr_sxx(features[18], features[16]) * regr_syy(features[18], features[16]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[18], features[16]) / sqrt(regr_sxx(features[18], features[16]) * regr_syy(features[18], features[16])))) END}, {'a': 15, 'b': 18, 'c': CASE WHEN regr_sxx(features[19], features[16]) * regr_syy(features[19], features[16]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[19], features[16]) / sqrt(regr_sxx(features[19], features[16]) * regr_syy(features[19], features[16])))) END}, {'a': 15, 'b': 19, 'c': CASE WHEN regr_sxx(features[20], features[16]) * regr_syy(features[20], features[16]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[20], features[16]) / sqrt(regr_sxx(features[20], features[16]) * regr_syy(features[20], features[16])))) END}, {'a': 15, 'b': 20, 'c': CASE WHEN regr_sxx(features[21], features[16]) * regr_syy(features[21], features[16]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[21], features[16]) / sqrt(regr_sxx(features[21], features[16]) * regr_syy(features[21], features[16])))) END}, {'a': 15, 'b': 21, 'c': CASE WHEN regr_sxx(features[22], features[16]) * regr_syy(features[22], features[16]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[22], features[16]) / sqrt(regr_sxx(features[22], features[16]) * regr_syy(features[22], features[16])))) END}, {'a': 15, 'b': 22, 'c': CASE WHEN regr_sxx(features[23], features[16]) * regr_syy(features[23], features[16]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[23], features[16]) / sqrt(regr_sxx(features[23], features[16]) * regr_syy(features[23], features[16])))) END}, {'a': 15, 'b': 23, 'c': CASE WHEN regr_sxx(features[24], features[16]) * regr_syy(features[24], features[16]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[24], features[16]) / sqrt(regr_sxx(features[24], features[16]) * regr_syy(features[24], features[16])))) END}, {'a': 15, 'b': 24, 'c': CASE WHEN regr_sxx(features[25], features[16]) * regr_syy(features[25], features[16]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[25], features[16]) / sqrt(regr_sxx(features[25], features[16]) * regr_syy(features[25], features[16])))) END}, {'a': 15, 'b': 25, 'c': CASE WHEN regr_sxx(features[26], features[16]) * regr_syy(features[26], features[16]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[26], features[16]) / sqrt(regr_sxx(features[26], features[16]) * regr_syy(features[26], features[16])))) END}, {'a': 15, 'b': 26, 'c': CASE WHEN regr_sxx(features[27], features[16]) * regr_syy(features[27], features[16]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[27], features[16]) / sqrt(regr_sxx(features[27], features[16]) * regr_syy(features[27], features[16])))) END}, {'a': 15, 'b': 27, 'c': CASE WHEN regr_sxx(features[28], features[16]) * regr_syy(features[28], features[16]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[28], features[16]) / sqrt(regr_sxx(features[28], features[16]) * regr_syy(features[28], features[16])))) END}, {'a': 15, 'b': 28, 'c': CASE WHEN regr_sxx(features[29], features[16]) * regr_syy(features[29], features[16]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[29], features[16]) / sqrt(regr_sxx(features[29], features[16]) * regr_syy(features[29], features[16])))) END}, {'a': 15, 'b': 29, 'c': CASE WHEN regr_sxx(features[30], features[16]) * regr_syy(features[30], features[16]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[30], features[16]) / sqrt(regr_sxx(features[30], features[16]) * regr_syy(features[30], features[16])))) END}, {'a': 15, 'b': 30, 'c': CASE WHEN regr_sxx(features[31], features[16]) * regr_syy(features[31], features[16]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[31], features[16]) / sqrt(regr_sxx(features[31], features[16]) * regr_syy(features[31], features[16])))) END}, {'a': 15, 'b': 31, 'c': CASE WHEN regr_sxx(features[32], features[16]) * regr_syy(features[32], features[16]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[32], features[16]) / sqrt(regr_sxx(features[32], features[16]) * regr_syy(features[32], features[16])))) END}, {'a': 15, 'b': 32, 'c': CASE WHEN regr_sxx(features[33], features[16]) * regr_syy(features[33], features[16]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[33], features[16]) / sqrt(regr_sxx(features[33], features[16]) * regr_syy(features[33], features[16])))) END}, {'a': 15, 'b': 33, 'c': CASE WHEN regr_sxx(features[34], features[16]) * regr_syy(features[34], features[16]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[34], features[16]) / sqrt(regr_sxx(features[34], features[16]) * regr_syy(features[34], features[16])))) END}, {'a': 15, 'b': 34, 'c': CASE WHEN regr_sxx(features[35], features[16]) * regr_syy(features[35], features[16]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[35], features[16]) / sqrt(regr_sxx(features[35], features[16]) * regr_syy(features[35], features[16])))) END}, {'a': 15, 'b': 35, 'c': CASE WHEN regr_sxx(features[36], features[16]) * regr_syy(features[36], features[16]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[36], features[16]) / sqrt(regr_sxx(features[36], features[16]) * regr_syy(features[36], features[16])))) END}, {'a': 15, 'b': 36, 'c': CASE WHEN regr_sxx(features[37], features[16]) * regr_syy(features[37], features[16]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[37], features[16]) / sqrt(regr_sxx(features[37], features[16]) * regr_syy(features[37], features[16])))) END}, {'a': 15, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[16]) * regr_syy(features[38], features[16]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[16]) / sqrt(regr_sxx(features[38], features[16]) * regr_syy(features[38], features[16])))) END}, {'a': 16, 'b': 17, 'c': CASE WHEN regr_sxx(features[18], features[17]) * regr_syy(features[18], features[17]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[18], features[17]) / sqrt(regr_sxx(features[18], features[17]) * regr_syy(features[18], features[17])))) END}, {'a': 16, 'b': 18, 'c': CASE WHEN regr_sxx(features[19], features[17]) * regr_syy(features[19], features[17]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[19], features[17]) / sqrt(regr_sxx(features[19], features[17]) * regr_syy(features[19], features[17])))) END}, {'a': 16, 'b': 19, 'c': CASE WHEN regr_sxx(features[20], features[17]) * regr_syy(features[20], features[17]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[20], features[17]) / sqrt(regr_sxx(features[20], features[17]) * regr_syy(features[20], features[17])))) END}, {'a': 16, 'b': 20, 'c': CASE WHEN regr_sxx(features[21], features[17]) * regr_syy(features[21], features[17]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[21], features[17]) / sqrt(regr_sxx(features[21], features[17]) * regr_syy(features[21], features[17])))) END}, {'a': 16, 'b': 21, 'c': CASE WHEN regr_sxx(features[22], features[17]) * regr_syy(features[22], features[17]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[22], features[17]) / sqrt(regr_sxx(features[22], features[17]) * regr_syy(features[22], features[17])))) END}, {'a': 16, 'b': 22, 'c': CASE WHEN regr_sxx(features[23], features[17]) * regr_syy(features[23], features[17]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[23], features[17]) / sqrt(regr_sxx(features[23], features[17]) * regr_syy(features[23], features[17])))) END}, {'a': 16, 'b': 23, 'c': CASE WHEN regr_sxx(features[24], features[17]) * regr_syy(features[24], features[17]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[24], features[17]) / sqrt(regr_sxx(features[24], features[17]) * regr_syy(features[24], features[17])))) END}, {'a': 16, 'b': 24, 'c': CASE WHEN regr_sxx(features[25], features[17]) * regr_syy(features[25], features[17]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[25], features[17]) / sqrt(regr_sxx(features[25], features[17]) * regr_syy(features[25], features[17])))) END}, {'a': 16, 'b': 25, 'c': CASE WHEN regr_sxx(features[26], features[17]) * regr_syy(features[26], features[17]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[26], features[17]) / sqrt(regr_sxx(features[26], features[17]) * regr_syy(features[26], features[17])))) END}, {'a': 16, 'b': 26, 'c': CASE WHEN regr_sxx(features[27], features[17]) * regr_syy(features[27], features[17]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[27], features[17]) / sqrt(regr_sxx(features[27], features[17]) * regr_syy(features[27], features[17])))) END}, {'a': 16, 'b': 27, 'c': CASE WHEN regr_sxx(features[28], features[17]) * regr_syy(features[28], features[17]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[28], features[17]) / sqrt(regr_sxx(features[28], features[17]) * regr_syy(features[28], features[17])))) END}, {'a': 16, 'b': 28, 'c': CASE WHEN regr_sxx(features[29], features[17]) * regr_syy(features[29], features[17]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[29], features[17]) / sqrt(regr_sxx(features[29], features[17]) * regr_syy(features[29], features[17])))) END}, {'a': 16, 'b': 29, 'c': CASE WHEN regr_sxx(features[30], features[17]) * regr_syy(features[30], features[17]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[30], features[17]) / sqrt(regr_sxx(features[30], features[17]) * regr_syy(features[30], features[17])))) END}, {'a': 16, 'b': 30, 'c': CASE WHEN regr_sxx(features[31], features[17]) * regr_syy(features[31], features[17]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[31], features[17]) / sqrt(regr_sxx(features[31], features[17]) * regr_syy(features[31], features[17])))) END}, {'a': 16, 'b': 31, 'c': CASE WHEN regr_sxx(features[32], features[17]) * regr_syy(features[32], features[17]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[32], features[17]) / sqrt(regr_sxx(features[32], features[17]) * regr_syy(features[32], features[17])))) END}, {'a': 16, 'b': 32, 'c': CASE WHEN regr_sxx(features[33], features[17]) * regr_syy(features[33], features[17]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[33], features[17]) / sqrt(regr_sxx(features[33], features[17]) * regr_syy(features[33], features[17])))) END}, {'a': 16, 'b': 33, 'c': CASE WHEN regr_sxx(features[34], features[17]) * regr_syy(features[34], features[17]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[34], features[17]) / sqrt(regr_sxx(features[34], features[17]) * regr_syy(features[34], features[17])))) END}, {'a': 16, 'b': 34, 'c': CASE WHEN regr_sxx(features[35], features[17]) * regr_syy(features[35], features[17]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[35], features[17]) / sqrt(regr_sxx(features[35], features[17]) * regr_syy(features[35], features[17])))) END}, {'a': 16, 'b': 35, 'c': CASE WHEN regr_sxx(features[36], features[17]) * regr_syy(features[36], features[17]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[36], features[17]) / sqrt(regr_sxx(features[36], features[17]) * regr_syy(features[36], features[17])))) END}, {'a': 16, 'b': 36, 'c': CASE WHEN regr_sxx(features[37], features[17]) * regr_syy(features[37], features[17]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[37], features[17]) / sqrt(regr_sxx(features[37], features[17]) * regr_syy(features[37], features[17])))) END}, {'a': 16, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[17]) * regr_syy(features[38], features[17]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[17]) / sqrt(regr_sxx(features[38], features[17]) * regr_syy(features[38], features[17])))) END}, {'a': 17, 'b': 18, 'c': CASE WHEN regr_sxx(features[19], features[18]) * regr_syy(features[19], features[18]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[19], features[18]) / sqrt(regr_sxx(features[19], features[18]) * regr_syy(features[19], features[18])))) END}, {'a': 17, 'b': 19, 'c': CASE WHEN regr_sxx(features[20], features[18]) * regr_syy(features[20], features[18]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[20], features[18]) / sqrt(regr_sxx(features[20], features[18]) * regr_syy(features[20], features[18])))) END}, {'a': 17, 'b': 20, 'c': CASE WHEN regr_sxx(features[21], features[18]) * regr_syy(features[21], features[18]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[21], features[18]) / sqrt(regr_sxx(features[21], features[18]) * regr_syy(features[21], features[18])))) END}, {'a': 17, 'b': 21, 'c': CASE WHEN regr_sxx(features[22], features[18]) * regr_syy(features[22], features[18]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[22], features[18]) / sqrt(regr_sxx(features[22], features[18]) * regr_syy(features[22], features[18])))) END}, {'a': 17, 'b': 22, 'c': CASE WHEN regr_sxx(features[23], features[18]) * regr_syy(features[23], features[18]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[23], features[18]) / sqrt(regr_sxx(features[23], features[18]) * regr_syy(features[23], features[18])))) END}, {'a': 17, 'b': 23, 'c': CASE WHEN regr_sxx(features[24], features[18]) * regr_syy(features[24], features[18]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[24], features[18]) / sqrt(regr_sxx(features[24], features[18]) * regr_syy(features[24], features[18])))) END}, {'a': 17, 'b': 24, 'c': CASE WHEN regr_sxx(features[25], features[18]) * regr_syy(features[25], features[18]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[25], features[18]) / sqrt(regr_sxx(features[25], features[18]) * regr_syy(features[25], features[18])))) END}, {'a': 17, 'b': 25, 'c': CASE WHEN regr_sxx(features[26], features[18]) * regr_syy(features[26], features[18]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[26], features[18]) / sqrt(regr_sxx(features[26], features[18]) * regr_syy(features[26], features[18])))) END}, {'a': 17, 'b': 26, 'c': CASE WHEN regr_sxx(features[27], features[18]) * regr_syy(features[27], features[18]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[27], features[18]) / sqrt(regr_sxx(features[27], features[18]) * regr_syy(features[27], features[18])))) END}, {'a': 17, 'b': 27, 'c': CASE WHEN regr_sxx(features[28], features[18]) * regr_syy(features[28], features[18]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[28], features[18]) / sqrt(regr_sxx(features[28], features[18]) * regr_syy(features[28], features[18])))) END}, {'a': 17, 'b': 28, 'c': CASE WHEN regr_sxx(features[29], features[18]) * regr_syy(features[29], features[18]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[29], features[18]) / sqrt(regr_sxx(features[29], features[18]) * regr_syy(features[29], features[18])))) END}, {'a': 17, 'b': 29, 'c': CASE WHEN regr_sxx(features[30], features[18]) * regr_syy(features[30], features[18]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[30], features[18]) / sqrt(regr_sxx(features[30], features[18]) * regr_syy(features[30], features[18])))) END}, {'a': 17, 'b': 30, 'c': CASE WHEN regr_sxx(features[31], features[18]) * regr_syy(features[31], features[18]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[31], features[18]) / sqrt(regr_sxx(features[31], features[18]) * regr_syy(features[31], features[18])))) END}, {'a': 17, 'b': 31, 'c': CASE WHEN regr_sxx(features[32], features[18]) * regr_syy(features[32], features[18]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[32], features[18]) / sqrt(regr_sxx(features[32], features[18]) * regr_syy(features[32], features[18])))) END}, {'a': 17, 'b': 32, 'c': CASE WHEN regr_sxx(features[33], features[18]) * regr_syy(features[33], features[18]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[33], features[18]) / sqrt(regr_sxx(features[33], features[18]) * regr_syy(features[33], features[18])))) END}, {'a': 17, 'b': 33, 'c': CASE WHEN regr_sxx(features[34], features[18]) * regr_syy(features[34], features[18]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[34], features[18]) / sqrt(regr_sxx(features[34], features[18]) * regr_syy(features[34], features[18])))) END}, {'a': 17, 'b': 34, 'c': CASE WHEN regr_sxx(features[35], features[18]) * regr_syy(features[35], features[18]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[35], features[18]) / sqrt(regr_sxx(features[35], features[18]) * regr_syy(features[35], features[18])))) END}, {'a': 17, 'b': 35, 'c': CASE WHEN regr_sxx(features[36], features[18]) * regr_syy(features[36], features[18]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[36], features[18]) / sqrt(regr_sxx(features[36], features[18]) * regr_syy(features[36], features[18])))) END}, {'a': 17, 'b': 36, 'c': CASE WHEN regr_sxx(features[37], features[18]) * regr_syy(features[37], features[18]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[37], features[18]) / sqrt(regr_sxx(features[37], features[18]) * regr_syy(features[37], features[18])))) END}, {'a': 17, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[18]) * regr_syy(features[38], features[18]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[18]) / sqrt(regr_sxx(features[38], features[18]) * regr_syy(features[38], features[18])))) END}, {'a': 18, 'b': 19, 'c': CASE WHEN regr_sxx(features[20], features[19]) * regr_syy(features[20], features[19]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[20], features[19]) / sqrt(regr_sxx(features[20], features[19]) * regr_syy(features[20], features[19])))) END}, {'a': 18, 'b': 20, 'c': CASE WHEN regr_sxx(features[21], features[19]) * regr_syy(features[21], features[19]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[21], features[19]) / sqrt(regr_sxx(features[21], features[19]) * regr_syy(features[21], features[19])))) END}, {'a': 18, 'b': 21, 'c': CASE WHEN regr_sxx(features[22], features[19]) * regr_syy(features[22], features[19]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[22], features[19]) / sqrt(regr_sxx(features[22], features[19]) * regr_syy(features[22], features[19])))) END}, {'a': 18, 'b': 22, 'c': CASE WHEN regr_sxx(features[23], features[19]) * regr_syy(features[23], features[19]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[23], features[19]) / sqrt(regr_sxx(features[23], features[19]) * regr_syy(features[23], features[19])))) END}, {'a': 18, 'b': 23, 'c': CASE WHEN regr_sxx(features[24], features[19]) * regr_syy(features[24], features[19]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[24], features[19]) / sqrt(regr_sxx(features[24], features[19]) * regr_syy(features[24], features[19])))) END}, {'a': 18, 'b': 24, 'c': CASE WHEN regr_sxx(features[25], features[19]) * regr_syy(features[25], features[19]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[25], features[19]) / sqrt(regr_sxx(features[25], features[19]) * regr_syy(features[25], features[19])))) END}, {'a': 18, 'b': 25, 'c': CASE WHEN regr_sxx(features[26], features[19]) * regr_syy(features[26], features[19]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[26], features[19]) / sqrt(regr_sxx(features[26], features[19]) * regr_syy(features[26], features[19])))) END}, {'a': 18, 'b': 26, 'c': CASE WHEN regr_sxx(features[27], features[19]) * regr_syy(features[27], features[19]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[27], features[19]) / sqrt(regr_sxx(features[27], features[19]) * regr_syy(features[27], features[19])))) END}, {'a': 18, 'b': 27, 'c': CASE WHEN regr_sxx(features[28], features[19]) * regr_syy(features[28], features[19]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[28], features[19]) / sqrt(regr_sxx(features[28], features[19]) * regr_syy(features[28], features[19])))) END}, {'a': 18, 'b': 28, 'c': CASE WHEN regr_sxx(features[29], features[19]) * regr_syy(features[29], features[19]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[29], features[19]) / sqrt(regr_sxx(features[29], features[19]) * regr_syy(features[29], features[19])))) END}, {'a': 18, 'b': 29, 'c': CASE WHEN regr_sxx(features[30], features[19]) * regr_syy(features[30], features[19]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[30], features[19]) / sqrt(regr_sxx(features[30], features[19]) * regr_syy(features[30], features[19])))) END}, {'a': 18, 'b': 30, 'c': CASE WHEN regr_sxx(features[31], features[19]) * regr_syy(features[31], features[19]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[31], features[19]) / sqrt(regr_sxx(features[31], features[19]) * regr_syy(features[31], features[19])))) END}, {'a': 18, 'b': 31, 'c': CASE WHEN regr_sxx(features[32], features[19]) * regr_syy(features[32], features[19]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[32], features[19]) / sqrt(regr_sxx(features[32], features[19]) * regr_syy(features[32], features[19])))) END}, {'a': 18, 'b': 32, 'c': CASE WHEN regr_sxx(features[33], features[19]) * regr_syy(features[33], features[19]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[33], features[19]) / sqrt(regr_sxx(features[33], features[19]) * regr_syy(features[33], features[19])))) END}, {'a': 18, 'b': 33, 'c': CASE WHEN regr_sxx(features[34], features[19]) * regr_syy(features[34], features[19]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[34], features[19]) / sqrt(regr_sxx(features[34], features[19]) * regr_syy(features[34], features[19])))) END}, {'a': 18, 'b': 34, 'c': CASE WHEN regr_sxx(features[35], features[19]) * regr_syy(features[35], features[19]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[35], features[19]) / sqrt(regr_sxx(features[35], features[19]) * regr_syy(features[35], features[19])))) END}, {'a': 18, 'b': 35, 'c': CASE WHEN regr_sxx(features[36], features[19]) * regr_syy(features[36], features[19]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[36], features[19]) / sqrt(regr_sxx(features[36], features[19]) * regr_syy(features[36], features[19])))) END}, {'a': 18, 'b': 36, 'c': CASE WHEN regr_sxx(features[37], features[19]) * regr_syy(features[37], features[19]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[37], features[19]) / sqrt(regr_sxx(features[37], features[19]) * regr_syy(features[37], features[19])))) END}, {'a': 18, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[19]) * regr_syy(features[38], features[19]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[19]) / sqrt(regr_sxx(features[38], features[19]) * regr_syy(features[38], features[19])))) END}, {'a': 19, 'b': 20, 'c': CASE WHEN regr_sxx(features[21], features[20]) * regr_syy(features[21], features[20]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[21], features[20]) / sqrt(regr_sxx(features[21], features[20]) * regr_syy(features[21], features[20])))) END}, {'a': 19, 'b': 21, 'c': CASE WHEN regr_sxx(features[22], features[20]) * regr_syy(features[22], features[20]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[22], features[20]) / sqrt(regr_sxx(features[22], features[20]) * regr_syy(features[22], features[20])))) END}, {'a': 19, 'b': 22, 'c': CASE WHEN regr_sxx(features[23], features[20]) * regr_syy(features[23], features[20]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[23], features[20]) / sqrt(regr_sxx(features[23], features[20]) * regr_syy(features[23], features[20])))) END}, {'a': 19, 'b': 23, 'c': CASE WHEN regr_sxx(features[24], features[20]) * regr_syy(features[24], features[20]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[24], features[20]) / sqrt(regr_sxx(features[24], features[20]) * regr_syy(features[24], features[20])))) END}, {'a': 19, 'b': 24, 'c': CASE WHEN regr_sxx(features[25], features[20]) * regr_syy(features[25], features[20]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[25], features[20]) / sqrt(regr_sxx(features[25], features[20]) * regr_syy(features[25], features[20])))) END}, {'a': 19, 'b': 25, 'c': CASE WHEN regr_sxx(features[26], features[20]) * regr_syy(features[26], features[20]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[26], features[20]) / sqrt(regr_sxx(features[26], features[20]) * regr_syy(features[26], features[20])))) END}, {'a': 19, 'b': 26, 'c': CASE WHEN regr_sxx(features[27], features[20]) * regr_syy(features[27], features[20]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[27], features[20]) / sqrt(regr_sxx(features[27], features[20]) * regr_syy(features[27], features[20])))) END}, {'a': 19, 'b': 27, 'c': CASE WHEN regr_sxx(features[28], features[20]) * regr_syy(features[28], features[20]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[28], features[20]) / sqrt(regr_sxx(features[28], features[20]) * regr_syy(features[28], features[20])))) END}, {'a': 19, 'b': 28, 'c': CASE WHEN regr_sxx(features[29], features[20]) * regr_syy(features[29], features[20]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[29], features[20]) / sqrt(regr_sxx(features[29], features[20]) * regr_syy(features[29], features[20])))) END}, {'a': 19, 'b': 29, 'c': CASE WHEN regr_sxx(features[30], features[20]) * regr_syy(features[30], features[20]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[30], features[20]) / sqrt(regr_sxx(features[30], features[20]) * regr_syy(features[30], features[20])))) END}, {'a': 19, 'b': 30, 'c': CASE WHEN regr_sxx(features[31], features[20]) * regr_syy(features[31], features[20]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[31], features[20]) / sqrt(regr_sxx(features[31], features[20]) * regr_syy(features[31], features[20])))) END}, {'a': 19, 'b': 31, 'c': CASE WHEN regr_sxx(features[32], features[20]) * regr_syy(features[32], features[20]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[32], features[20]) / sqrt(regr_sxx(features[32], features[20]) * regr_syy(features[32], features[20])))) END}, {'a': 19, 'b': 32, 'c': CASE WHEN regr_sxx(features[33], features[20]) * regr_syy(features[33], features[20]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[33], features[20]) / sqrt(regr_sxx(features[33], features[20]) * regr_syy(features[33], features[20])))) END}, {'a': 19, 'b': 33, 'c': CASE WHEN regr_sxx(features[34], features[20]) * regr_syy(features[34], features[20]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[34], features[20]) / sqrt(regr_sxx(features[34], features[20]) * regr_syy(features[34], features[20])))) END}, {'a': 19, 'b': 34, 'c': CASE WHEN regr_sxx(features[35], features[20]) * regr_syy(features[35], features[20]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[35], features[20]) / sqrt(regr_sxx(features[35], features[20]) * regr_syy(features[35], features[20])))) END}, {'a': 19, 'b': 35, 'c': CASE WHEN regr_sxx(features[36], features[20]) * regr_syy(features[36], features[20]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[36], features[20]) / sqrt(regr_sxx(features[36], features[20]) * regr_syy(features[36], features[20])))) END}, {'a': 19, 'b': 36, 'c': CASE WHEN regr_sxx(features[37], features[20]) * regr_syy(features[37], features[20]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[37], features[20]) / sqrt(regr_sxx(features[37], features[20]) * regr_syy(features[37], features[20])))) END}, {'a': 19, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[20]) * regr_syy(features[38], features[20]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[20]) / sqrt(regr_sxx(features[38], features[20]) * regr_syy(features[38], features[20])))) END}, {'a': 20, 'b': 21, 'c': CASE WHEN regr_sxx(features[22], features[21]) * regr_syy(features[22], features[21]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[22], features[21]) / sqrt(regr_sxx(features[22], features[21]) * regr_syy(features[22], features[21])))) END}, {'a': 20, 'b': 22, 'c': CASE WHEN regr_sxx(features[23], features[21]) * regr_syy(features[23], features[21]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[23], features[21]) / sqrt(regr_sxx(features[23], features[21]) * regr_syy(features[23], features[21])))) END}, {'a': 20, 'b': 23, 'c': CASE WHEN regr_sxx(features[24], features[21]) * regr_syy(features[24], features[21]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[24], features[21]) / sqrt(regr_sxx(features[24], features[21]) * regr_syy(features[24], features[21])))) END}, {'a': 20, 'b': 24, 'c': CASE WHEN regr_sxx(features[25], features[21]) * regr_syy(features[25], features[21]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[25], features[21]) / sqrt(regr_sxx(features[25], features[21]) * regr_syy(features[25], features[21])))) END}, {'a': 20, 'b': 25, 'c': CASE WHEN regr_sxx(features[26], features[21]) * regr_syy(features[26], features[21]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[26], features[21]) / sqrt(regr_sxx(features[26], features[21]) * regr_syy(features[26], features[21])))) END}, {'a': 20, 'b': 26, 'c': CASE WHEN regr_sxx(features[27], features[21]) * regr_syy(features[27], features[21]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[27], features[21]) / sqrt(regr_sxx(features[27], features[21]) * regr_syy(features[27], features[21])))) END}, {'a': 20, 'b': 27, 'c': CASE WHEN regr_sxx(features[28], features[21]) * regr_syy(features[28], features[21]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[28], features[21]) / sqrt(regr_sxx(features[28], features[21]) * regr_syy(features[28], features[21])))) END}, {'a': 20, 'b': 28, 'c': CASE WHEN regr_sxx(features[29], features[21]) * regr_syy(features[29], features[21]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[29], features[21]) / sqrt(regr_sxx(features[29], features[21]) * regr_syy(features[29], features[21])))) END}, {'a': 20, 'b': 29, 'c': CASE WHEN regr_sxx(features[30], features[21]) * regr_syy(features[30], features[21]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[30], features[21]) / sqrt(regr_sxx(features[30], features[21]) * regr_syy(features[30], features[21])))) END}, {'a': 20, 'b': 30, 'c': CASE WHEN regr_sxx(features[31], features[21]) * regr_syy(features[31], features[21]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[31], features[21]) / sqrt(regr_sxx(features[31], features[21]) * regr_syy(features[31], features[21])))) END}, {'a': 20, 'b': 31, 'c': CASE WHEN regr_sxx(features[32], features[21]) * regr_syy(features[32], features[21]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[32], features[21]) / sqrt(regr_sxx(features[32], features[21]) * regr_syy(features[32], features[21])))) END}, {'a': 20, 'b': 32, 'c': CASE WHEN regr_sxx(features[33], features[21]) * regr_syy(features[33], features[21]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[33], features[21]) / sqrt(regr_sxx(features[33], features[21]) * regr_syy(features[33], features[21])))) END}, {'a': 20, 'b': 33, 'c': CASE WHEN regr_sxx(features[34], features[21]) * regr_syy(features[34], features[21]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[34], features[21]) / sqrt(regr_sxx(features[34], features[21]) * regr_syy(features[34], features[21])))) END}, {'a': 20, 'b': 34, 'c': CASE WHEN regr_sxx(features[35], features[21]) * regr_syy(features[35], features[21]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[35], features[21]) / sqrt(regr_sxx(features[35], features[21]) * regr_syy(features[35], features[21])))) END}, {'a': 20, 'b': 35, 'c': CASE WHEN regr_sxx(features[36], features[21]) * regr_syy(features[36], features[21]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[36], features[21]) / sqrt(regr_sxx(features[36], features[21]) * regr_syy(features[36], features[21])))) END}, {'a': 20, 'b': 36, 'c': CASE WHEN regr_sxx(features[37], features[21]) * regr_syy(features[37], features[21]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[37], features[21]) / sqrt(regr_sxx(features[37], features[21]) * regr_syy(features[37], features[21])))) END}, {'a': 20, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[21]) * regr_syy(features[38], features[21]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[21]) / sqrt(regr_sxx(features[38], features[21]) * regr_syy(features[38], features[21])))) END}, {'a': 21, 'b': 22, 'c': CASE WHEN regr_sxx(features[23], features[22]) * regr_syy(features[23], features[22]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[23], features[22]) / sqrt(regr_sxx(features[23], features[22]) * regr_syy(features[23], features[22])))) END}, {'a': 21, 'b': 23, 'c': CASE WHEN regr_sxx(features[24], features[22]) * regr_syy(features[24], features[22]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[24], features[22]) / sqrt(regr_sxx(features[24], features[22]) * regr_syy(features[24], features[22])))) END}, {'a': 21, 'b': 24, 'c': CASE WHEN regr_sxx(features[25], features[22]) * regr_syy(features[25], features[22]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[25], features[22]) / sqrt(regr_sxx(features[25], features[22]) * regr_syy(features[25], features[22])))) END}, {'a': 21, 'b': 25, 'c': CASE WHEN regr_sxx(features[26], features[22]) * regr_syy(features[26], features[22]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[26], features[22]) / sqrt(regr_sxx(features[26], features[22]) * regr_syy(features[26], features[22])))) END}, {'a': 21, 'b': 26, 'c': CASE WHEN regr_sxx(features[27], features[22]) * regr_syy(features[27], features[22]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[27], features[22]) / sqrt(regr_sxx(features[27], features[22]) * regr_syy(features[27], features[22])))) END}, {'a': 21, 'b': 27, 'c': CASE WHEN regr_sxx(features[28], features[22]) * regr_syy(features[28], features[22]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[28], features[22]) / sqrt(regr_sxx(features[28], features[22]) * regr_syy(features[28], features[22])))) END}, {'a': 21, 'b': 28, 'c': CASE WHEN regr_sxx(features[29], features[22]) * regr_syy(features[29], features[22]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[29], features[22]) / sqrt(regr_sxx(features[29], features[22]) * regr_syy(features[29], features[22])))) END}, {'a': 21, 'b': 29, 'c': CASE WHEN regr_sxx(features[30], features[22]) * regr_syy(features[30], features[22]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[30], features[22]) / sqrt(regr_sxx(features[30], features[22]) * regr_syy(features[30], features[22])))) END}, {'a': 21, 'b': 30, 'c': CASE WHEN regr_sxx(features[31], features[22]) * regr_syy(features[31], features[22]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[31], features[22]) / sqrt(regr_sxx(features[31], features[22]) * regr_syy(features[31], features[22])))) END}, {'a': 21, 'b': 31, 'c': CASE WHEN regr_sxx(features[32], features[22]) * regr_syy(features[32], features[22]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[32], features[22]) / sqrt(regr_sxx(features[32], features[22]) * regr_syy(features[32], features[22])))) END}, {'a': 21, 'b': 32, 'c': CASE WHEN regr_sxx(features[33], features[22]) * regr_syy(features[33], features[22]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[33], features[22]) / sqrt(regr_sxx(features[33], features[22]) * regr_syy(features[33], features[22])))) END}, {'a': 21, 'b': 33, 'c': CASE WHEN regr_sxx(features[34], features[22]) * regr_syy(features[34], features[22]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[34], features[22]) / sqrt(regr_sxx(features[34], features[22]) * regr_syy(features[34], features[22])))) END}, {'a': 21, 'b': 34, 'c': CASE WHEN regr_sxx(features[35], features[22]) * regr_syy(features[35], features[22]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[35], features[22]) / sqrt(regr_sxx(features[35], features[22]) * regr_syy(features[35], features[22])))) END}, {'a': 21, 'b': 35, 'c': CASE WHEN regr_sxx(features[36], features[22]) * regr_syy(features[36], features[22]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[36], features[22]) / sqrt(regr_sxx(features[36], features[22]) * regr_syy(features[36], features[22])))) END}, {'a': 21, 'b': 36, 'c': CASE WHEN regr_sxx(features[37], features[22]) * regr_syy(features[37], features[22]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[37], features[22]) / sqrt(regr_sxx(features[37], features[22]) * regr_syy(features[37], features[22])))) END}, {'a': 21, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[22]) * regr_syy(features[38], features[22]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[22]) / sqrt(regr_sxx(features[38], features[22]) * regr_syy(features[38], features[22])))) END}, {'a': 22, 'b': 23, 'c': CASE WHEN regr_sxx(features[24], features[23]) * regr_syy(features[24], features[23]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[24], features[23]) / sqrt(regr_sxx(features[24], features[23]) * regr_syy(features[24], features[23])))) END}, {'a': 22, 'b': 24, 'c': CASE WHEN regr_sxx(features[25], features[23]) * regr_syy(features[25], features[23]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[25], features[23]) / sqrt(regr_sxx(features[25], features[23]) * regr_syy(features[25], features[23])))) END}, {'a': 22, 'b': 25, 'c': CASE WHEN regr_sxx(features[26], features[23]) * regr_syy(features[26], features[23]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[26], features[23]) / sqrt(regr_sxx(features[26], features[23]) * regr_syy(features[26], features[23])))) END}, {'a': 22, 'b': 26, 'c': CASE WHEN regr_sxx(features[27], features[23]) * regr_syy(features[27], features[23]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[27], features[23]) / sqrt(regr_sxx(features[27], features[23]) * regr_syy(features[27], features[23])))) END}, {'a': 22, 'b': 27, 'c': CASE WHEN regr_sxx(features[28], features[23]) * regr_syy(features[28], features[23]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[28], features[23]) / sqrt(regr_sxx(features[28], features[23]) * regr_syy(features[28], features[23])))) END}, {'a': 22, 'b': 28, 'c': CASE WHEN regr_sxx(features[29], features[23]) * regr_syy(features[29], features[23]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[29], features[23]) / sqrt(regr_sxx(features[29], features[23]) * regr_syy(features[29], features[23])))) END}, {'a': 22, 'b': 29, 'c': CASE WHEN regr_sxx(features[30], features[23]) * regr_syy(features[30], features[23]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[30], features[23]) / sqrt(regr_sxx(features[30], features[23]) * regr_syy(features[30], features[23])))) END}, {'a': 22, 'b': 30, 'c': CASE WHEN regr_sxx(features[31], features[23]) * regr_syy(features[31], features[23]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[31], features[23]) / sqrt(regr_sxx(features[31], features[23]) * regr_syy(features[31], features[23])))) END}, {'a': 22, 'b': 31, 'c': CASE WHEN regr_sxx(features[32], features[23]) * regr_syy(features[32], features[23]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[32], features[23]) / sqrt(regr_sxx(features[32], features[23]) * regr_syy(features[32], features[23])))) END}, {'a': 22, 'b': 32, 'c': CASE WHEN regr_sxx(features[33], features[23]) * regr_syy(features[33], features[23]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[33], features[23]) / sqrt(regr_sxx(features[33], features[23]) * regr_syy(features[33], features[23])))) END}, {'a': 22, 'b': 33, 'c': CASE WHEN regr_sxx(features[34], features[23]) * regr_syy(features[34], features[23]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[34], features[23]) / sqrt(regr_sxx(features[34], features[23]) * regr_syy(features[34], features[23])))) END}, {'a': 22, 'b': 34, 'c': CASE WHEN regr_sxx(features[35], features[23]) * regr_syy(features[35], features[23]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[35], features[23]) / sqrt(regr_sxx(features[35], features[23]) * regr_syy(features[35], features[23])))) END}, {'a': 22, 'b': 35, 'c': CASE WHEN regr_sxx(features[36], features[23]) * regr_syy(features[36], features[23]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[36], features[23]) / sqrt(regr_sxx(features[36], features[23]) * regr_syy(features[36], features[23])))) END}, {'a': 22, 'b': 36, 'c': CASE WHEN regr_sxx(features[37], features[23]) * regr_syy(features[37], features[23]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[37], features[23]) / sqrt(regr_sxx(features[37], features[23]) * regr_syy(features[37], features[23])))) END}, {'a': 22, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[23]) * regr_syy(features[38], features[23]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[23]) / sqrt(regr_sxx(features[38], features[23]) * regr_syy(features[38], features[23])))) END}, {'a': 23, 'b': 24, 'c': CASE WHEN regr_sxx(features[25], features[24]) * regr_syy(features[25], features[24]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[25], features[24]) / sqrt(regr_sxx(features[25], features[24]) * regr_syy(features[25], features[24])))) END}, {'a': 23, 'b': 25, 'c': CASE WHEN regr_sxx(features[26], features[24]) * regr_syy(features[26], features[24]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[26], features[24]) / sqrt(regr_sxx(features[26], features[24]) * regr_syy(features[26], features[24])))) END}, {'a': 23, 'b': 26, 'c': CASE WHEN regr_sxx(features[27], features[24]) * regr_syy(features[27], features[24]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[27], features[24]) / sqrt(regr_sxx(features[27], features[24]) * regr_syy(features[27], features[24])))) END}, {'a': 23, 'b': 27, 'c': CASE WHEN regr_sxx(features[28], features[24]) * regr_syy(features[28], features[24]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[28], features[24]) / sqrt(regr_sxx(features[28], features[24]) * regr_syy(features[28], features[24])))) END}, {'a': 23, 'b': 28, 'c': CASE WHEN regr_sxx(features[29], features[24]) * regr_syy(features[29], features[24]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[29], features[24]) / sqrt(regr_sxx(features[29], features[24]) * regr_syy(features[29], features[24])))) END}, {'a': 23, 'b': 29, 'c': CASE WHEN regr_sxx(features[30], features[24]) * regr_syy(features[30], features[24]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[30], features[24]) / sqrt(regr_sxx(features[30], features[24]) * regr_syy(features[30], features[24])))) END}, {'a': 23, 'b': 30, 'c': CASE WHEN regr_sxx(features[31], features[24]) * regr_syy(features[31], features[24]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[31], features[24]) / sqrt(regr_sxx(features[31], features[24]) * regr_syy(features[31], features[24])))) END}, {'a': 23, 'b': 31, 'c': CASE WHEN regr_sxx(features[32], features[24]) * regr_syy(features[32], features[24]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[32], features[24]) / sqrt(regr_sxx(features[32], features[24]) * regr_syy(features[32], features[24])))) END}, {'a': 23, 'b': 32, 'c': CASE WHEN regr_sxx(features[33], features[24]) * regr_syy(features[33], features[24]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[33], features[24]) / sqrt(regr_sxx(features[33], features[24]) * regr_syy(features[33], features[24])))) END}, {'a': 23, 'b': 33, 'c': CASE WHEN regr_sxx(features[34], features[24]) * regr_syy(features[34], features[24]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[34], features[24]) / sqrt(regr_sxx(features[34], features[24]) * regr_syy(features[34], features[24])))) END}, {'a': 23, 'b': 34, 'c': CASE WHEN regr_sxx(features[35], features[24]) * regr_syy(features[35], features[24]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[35], features[24]) / sqrt(regr_sxx(features[35], features[24]) * regr_syy(features[35], features[24])))) END}, {'a': 23, 'b': 35, 'c': CASE WHEN regr_sxx(features[36], features[24]) * regr_syy(features[36], features[24]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[36], features[24]) / sqrt(regr_sxx(features[36], features[24]) * regr_syy(features[36], features[24])))) END}, {'a': 23, 'b': 36, 'c': CASE WHEN regr_sxx(features[37], features[24]) * regr_syy(features[37], features[24]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[37], features[24]) / sqrt(regr_sxx(features[37], features[24]) * regr_syy(features[37], features[24])))) END}, {'a': 23, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[24]) * regr_syy(features[38], features[24]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[24]) / sqrt(regr_sxx(features[38], features[24]) * regr_syy(features[38], features[24])))) END}, {'a': 24, 'b': 25, 'c': CASE WHEN regr_sxx(features[26], features[25]) * regr_syy(features[26], features[25]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[26], features[25]) / sqrt(regr_sxx(features[26], features[25]) * regr_syy(features[26], features[25])))) END}, {'a': 24, 'b': 26, 'c': CASE WHEN regr_sxx(features[27], features[25]) * regr_syy(features[27], features[25]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[27], features[25]) / sqrt(regr_sxx(features[27], features[25]) * regr_syy(features[27], features[25])))) END}, {'a': 24, 'b': 27, 'c': CASE WHEN regr_sxx(features[28], features[25]) * regr_syy(features[28], features[25]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[28], features[25]) / sqrt(regr_sxx(features[28], features[25]) * regr_syy(features[28], features[25])))) END}, {'a': 24, 'b': 28, 'c': CASE WHEN regr_sxx(features[29], features[25]) * regr_syy(features[29], features[25]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[29], features[25]) / sqrt(regr_sxx(features[29], features[25]) * regr_syy(features[29], features[25])))) END}, {'a': 24, 'b': 29, 'c': CASE WHEN regr_sxx(features[30], features[25]) * regr_syy(features[30], features[25]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[30], features[25]) / sqrt(regr_sxx(features[30], features[25]) * regr_syy(features[30], features[25])))) END}, {'a': 24, 'b': 30, 'c': CASE WHEN regr_sxx(features[31], features[25]) * regr_syy(features[31], features[25]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[31], features[25]) / sqrt(regr_sxx(features[31], features[25]) * regr_syy(features[31], features[25])))) END}, {'a': 24, 'b': 31, 'c': CASE WHEN regr_sxx(features[32], features[25]) * regr_syy(features[32], features[25]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[32], features[25]) / sqrt(regr_sxx(features[32], features[25]) * regr_syy(features[32], features[25])))) END}, {'a': 24, 'b': 32, 'c': CASE WHEN regr_sxx(features[33], features[25]) * regr_syy(features[33], features[25]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[33], features[25]) / sqrt(regr_sxx(features[33], features[25]) * regr_syy(features[33], features[25])))) END}, {'a': 24, 'b': 33, 'c': CASE WHEN regr_sxx(features[34], features[25]) * regr_syy(features[34], features[25]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[34], features[25]) / sqrt(regr_sxx(features[34], features[25]) * regr_syy(features[34], features[25])))) END}, {'a': 24, 'b': 34, 'c': CASE WHEN regr_sxx(features[35], features[25]) * regr_syy(features[35], features[25]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[35], features[25]) / sqrt(regr_sxx(features[35], features[25]) * regr_syy(features[35], features[25])))) END}, {'a': 24, 'b': 35, 'c': CASE WHEN regr_sxx(features[36], features[25]) * regr_syy(features[36], features[25]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[36], features[25]) / sqrt(regr_sxx(features[36], features[25]) * regr_syy(features[36], features[25])))) END}, {'a': 24, 'b': 36, 'c': CASE WHEN regr_sxx(features[37], features[25]) * regr_syy(features[37], features[25]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[37], features[25]) / sqrt(regr_sxx(features[37], features[25]) * regr_syy(features[37], features[25])))) END}, {'a': 24, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[25]) * regr_syy(features[38], features[25]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[25]) / sqrt(regr_sxx(features[38], features[25]) * regr_syy(features[38], features[25])))) END}, {'a': 25, 'b': 26, 'c': CASE WHEN regr_sxx(features[27], features[26]) * regr_syy(features[27], features[26]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[27], features[26]) / sqrt(regr_sxx(features[27], features[26]) * regr_syy(features[27], features[26])))) END}, {'a': 25, 'b': 27, 'c': CASE WHEN regr_sxx(features[28], features[26]) * regr_syy(features[28], features[26]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[28], features[26]) / sqrt(regr_sxx(features[28], features[26]) * regr_syy(features[28], features[26])))) END}, {'a': 25, 'b': 28, 'c': CASE WHEN regr_sxx(features[29], features[26]) * regr_syy(features[29], features[26]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[29], features[26]) / sqrt(regr_sxx(features[29], features[26]) * regr_syy(features[29], features[26])))) END}, {'a': 25, 'b': 29, 'c': CASE WHEN regr_sxx(features[30], features[26]) * regr_syy(features[30], features[26]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[30], features[26]) / sqrt(regr_sxx(features[30], features[26]) * regr_syy(features[30], features[26])))) END}, {'a': 25, 'b': 30, 'c': CASE WHEN regr_sxx(features[31], features[26]) * regr_syy(features[31], features[26]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[31], features[26]) / sqrt(regr_sxx(features[31], features[26]) * regr_syy(features[31], features[26])))) END}, {'a': 25, 'b': 31, 'c': CASE WHEN regr_sxx(features[32], features[26]) * regr_syy(features[32], features[26]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[32], features[26]) / sqrt(regr_sxx(features[32], features[26]) * regr_syy(features[32], features[26])))) END}, {'a': 25, 'b': 32, 'c': CASE WHEN regr_sxx(features[33], features[26]) * regr_syy(features[33], features[26]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[33], features[26]) / sqrt(regr_sxx(features[33], features[26]) * regr_syy(features[33], features[26])))) END}, {'a': 25, 'b': 33, 'c': CASE WHEN regr_sxx(features[34], features[26]) * regr_syy(features[34], features[26]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[34], features[26]) / sqrt(regr_sxx(features[34], features[26]) * regr_syy(features[34], features[26])))) END}, {'a': 25, 'b': 34, 'c': CASE WHEN regr_sxx(features[35], features[26]) * regr_syy(features[35], features[26]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[35], features[26]) / sqrt(regr_sxx(features[35], features[26]) * regr_syy(features[35], features[26])))) END}, {'a': 25, 'b': 35, 'c': CASE WHEN regr_sxx(features[36], features[26]) * regr_syy(features[36], features[26]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[36], features[26]) / sqrt(regr_sxx(features[36], features[26]) * regr_syy(features[36], features[26])))) END}, {'a': 25, 'b': 36, 'c': CASE WHEN regr_sxx(features[37], features[26]) * regr_syy(features[37], features[26]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[37], features[26]) / sqrt(regr_sxx(features[37], features[26]) * regr_syy(features[37], features[26])))) END}, {'a': 25, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[26]) * regr_syy(features[38], features[26]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[26]) / sqrt(regr_sxx(features[38], features[26]) * regr_syy(features[38], features[26])))) END}, {'a': 26, 'b': 27, 'c': CASE WHEN regr_sxx(features[28], features[27]) * regr_syy(features[28], features[27]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[28], features[27]) / sqrt(regr_sxx(features[28], features[27]) * regr_syy(features[28], features[27])))) END}, {'a': 26, 'b': 28, 'c': CASE WHEN regr_sxx(features[29], features[27]) * regr_syy(features[29], features[27]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[29], features[27]) / sqrt(regr_sxx(features[29], features[27]) * regr_syy(features[29], features[27])))) END}, {'a': 26, 'b': 29, 'c': CASE WHEN regr_sxx(features[30], features[27]) * regr_syy(features[30], features[27]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[30], features[27]) / sqrt(regr_sxx(features[30], features[27]) * regr_syy(features[30], features[27])))) END}, {'a': 26, 'b': 30, 'c': CASE WHEN regr_sxx(features[31], features[27]) * regr_syy(features[31], features[27]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[31], features[27]) / sqrt(regr_sxx(features[31], features[27]) * regr_syy(features[31], features[27])))) END}, {'a': 26, 'b': 31, 'c': CASE WHEN regr_sxx(features[32], features[27]) * regr_syy(features[32], features[27]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[32], features[27]) / sqrt(regr_sxx(features[32], features[27]) * regr_syy(features[32], features[27])))) END}, {'a': 26, 'b': 32, 'c': CASE WHEN regr_sxx(features[33], features[27]) * regr_syy(features[33], features[27]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[33], features[27]) / sqrt(regr_sxx(features[33], features[27]) * regr_syy(features[33], features[27])))) END}, {'a': 26, 'b': 33, 'c': CASE WHEN regr_sxx(features[34], features[27]) * regr_syy(features[34], features[27]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[34], features[27]) / sqrt(regr_sxx(features[34], features[27]) * regr_syy(features[34], features[27])))) END}, {'a': 26, 'b': 34, 'c': CASE WHEN regr_sxx(features[35], features[27]) * regr_syy(features[35], features[27]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[35], features[27]) / sqrt(regr_sxx(features[35], features[27]) * regr_syy(features[35], features[27])))) END}, {'a': 26, 'b': 35, 'c': CASE WHEN regr_sxx(features[36], features[27]) * regr_syy(features[36], features[27]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[36], features[27]) / sqrt(regr_sxx(features[36], features[27]) * regr_syy(features[36], features[27])))) END}, {'a': 26, 'b': 36, 'c': CASE WHEN regr_sxx(features[37], features[27]) * regr_syy(features[37], features[27]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[37], features[27]) / sqrt(regr_sxx(features[37], features[27]) * regr_syy(features[37], features[27])))) END}, {'a': 26, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[27]) * regr_syy(features[38], features[27]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[27]) / sqrt(regr_sxx(features[38], features[27]) * regr_syy(features[38], features[27])))) END}, {'a': 27, 'b': 28, 'c': CASE WHEN regr_sxx(features[29], features[28]) * regr_syy(features[29], features[28]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[29], features[28]) / sqrt(regr_sxx(features[29], features[28]) * regr_syy(features[29], features[28])))) END}, {'a': 27, 'b': 29, 'c': CASE WHEN regr_sxx(features[30], features[28]) * regr_syy(features[30], features[28]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[30], features[28]) / sqrt(regr_sxx(features[30], features[28]) * regr_syy(features[30], features[28])))) END}, {'a': 27, 'b': 30, 'c': CASE WHEN regr_sxx(features[31], features[28]) * regr_syy(features[31], features[28]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[31], features[28]) / sqrt(regr_sxx(features[31], features[28]) * regr_syy(features[31], features[28])))) END}, {'a': 27, 'b': 31, 'c': CASE WHEN regr_sxx(features[32], features[28]) * regr_syy(features[32], features[28]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[32], features[28]) / sqrt(regr_sxx(features[32], features[28]) * regr_syy(features[32], features[28])))) END}, {'a': 27, 'b': 32, 'c': CASE WHEN regr_sxx(features[33], features[28]) * regr_syy(features[33], features[28]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[33], features[28]) / sqrt(regr_sxx(features[33], features[28]) * regr_syy(features[33], features[28])))) END}, {'a': 27, 'b': 33, 'c': CASE WHEN regr_sxx(features[34], features[28]) * regr_syy(features[34], features[28]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[34], features[28]) / sqrt(regr_sxx(features[34], features[28]) * regr_syy(features[34], features[28])))) END}, {'a': 27, 'b': 34, 'c': CASE WHEN regr_sxx(features[35], features[28]) * regr_syy(features[35], features[28]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[35], features[28]) / sqrt(regr_sxx(features[35], features[28]) * regr_syy(features[35], features[28])))) END}, {'a': 27, 'b': 35, 'c': CASE WHEN regr_sxx(features[36], features[28]) * regr_syy(features[36], features[28]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[36], features[28]) / sqrt(regr_sxx(features[36], features[28]) * regr_syy(features[36], features[28])))) END}, {'a': 27, 'b': 36, 'c': CASE WHEN regr_sxx(features[37], features[28]) * regr_syy(features[37], features[28]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[37], features[28]) / sqrt(regr_sxx(features[37], features[28]) * regr_syy(features[37], features[28])))) END}, {'a': 27, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[28]) * regr_syy(features[38], features[28]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[28]) / sqrt(regr_sxx(features[38], features[28]) * regr_syy(features[38], features[28])))) END}, {'a': 28, 'b': 29, 'c': CASE WHEN regr_sxx(features[30], features[29]) * regr_syy(features[30], features[29]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[30], features[29]) / sqrt(regr_sxx(features[30], features[29]) * regr_syy(features[30], features[29])))) END}, {'a': 28, 'b': 30, 'c': CASE WHEN regr_sxx(features[31], features[29]) * regr_syy(features[31], features[29]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[31], features[29]) / sqrt(regr_sxx(features[31], features[29]) * regr_syy(features[31], features[29])))) END}, {'a': 28, 'b': 31, 'c': CASE WHEN regr_sxx(features[32], features[29]) * regr_syy(features[32], features[29]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[32], features[29]) / sqrt(regr_sxx(features[32], features[29]) * regr_syy(features[32], features[29])))) END}, {'a': 28, 'b': 32, 'c': CASE WHEN regr_sxx(features[33], features[29]) * regr_syy(features[33], features[29]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[33], features[29]) / sqrt(regr_sxx(features[33], features[29]) * regr_syy(features[33], features[29])))) END}, {'a': 28, 'b': 33, 'c': CASE WHEN regr_sxx(features[34], features[29]) * regr_syy(features[34], features[29]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[34], features[29]) / sqrt(regr_sxx(features[34], features[29]) * regr_syy(features[34], features[29])))) END}, {'a': 28, 'b': 34, 'c': CASE WHEN regr_sxx(features[35], features[29]) * regr_syy(features[35], features[29]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[35], features[29]) / sqrt(regr_sxx(features[35], features[29]) * regr_syy(features[35], features[29])))) END}, {'a': 28, 'b': 35, 'c': CASE WHEN regr_sxx(features[36], features[29]) * regr_syy(features[36], features[29]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[36], features[29]) / sqrt(regr_sxx(features[36], features[29]) * regr_syy(features[36], features[29])))) END}, {'a': 28, 'b': 36, 'c': CASE WHEN regr_sxx(features[37], features[29]) * regr_syy(features[37], features[29]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[37], features[29]) / sqrt(regr_sxx(features[37], features[29]) * regr_syy(features[37], features[29])))) END}, {'a': 28, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[29]) * regr_syy(features[38], features[29]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[29]) / sqrt(regr_sxx(features[38], features[29]) * regr_syy(features[38], features[29])))) END}, {'a': 29, 'b': 30, 'c': CASE WHEN regr_sxx(features[31], features[30]) * regr_syy(features[31], features[30]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[31], features[30]) / sqrt(regr_sxx(features[31], features[30]) * regr_syy(features[31], features[30])))) END}, {'a': 29, 'b': 31, 'c': CASE WHEN regr_sxx(features[32], features[30]) * regr_syy(features[32], features[30]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[32], features[30]) / sqrt(regr_sxx(features[32], features[30]) * regr_syy(features[32], features[30])))) END}, {'a': 29, 'b': 32, 'c': CASE WHEN regr_sxx(features[33], features[30]) * regr_syy(features[33], features[30]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[33], features[30]) / sqrt(regr_sxx(features[33], features[30]) * regr_syy(features[33], features[30])))) END}, {'a': 29, 'b': 33, 'c': CASE WHEN regr_sxx(features[34], features[30]) * regr_syy(features[34], features[30]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[34], features[30]) / sqrt(regr_sxx(features[34], features[30]) * regr_syy(features[34], features[30])))) END}, {'a': 29, 'b': 34, 'c': CASE WHEN regr_sxx(features[35], features[30]) * regr_syy(features[35], features[30]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[35], features[30]) / sqrt(regr_sxx(features[35], features[30]) * regr_syy(features[35], features[30])))) END}, {'a': 29, 'b': 35, 'c': CASE WHEN regr_sxx(features[36], features[30]) * regr_syy(features[36], features[30]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[36], features[30]) / sqrt(regr_sxx(features[36], features[30]) * regr_syy(features[36], features[30])))) END}, {'a': 29, 'b': 36, 'c': CASE WHEN regr_sxx(features[37], features[30]) * regr_syy(features[37], features[30]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[37], features[30]) / sqrt(regr_sxx(features[37], features[30]) * regr_syy(features[37], features[30])))) END}, {'a': 29, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[30]) * regr_syy(features[38], features[30]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[30]) / sqrt(regr_sxx(features[38], features[30]) * regr_syy(features[38], features[30])))) END}, {'a': 30, 'b': 31, 'c': CASE WHEN regr_sxx(features[32], features[31]) * regr_syy(features[32], features[31]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[32], features[31]) / sqrt(regr_sxx(features[32], features[31]) * regr_syy(features[32], features[31])))) END}, {'a': 30, 'b': 32, 'c': CASE WHEN regr_sxx(features[33], features[31]) * regr_syy(features[33], features[31]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[33], features[31]) / sqrt(regr_sxx(features[33], features[31]) * regr_syy(features[33], features[31])))) END}, {'a': 30, 'b': 33, 'c': CASE WHEN regr_sxx(features[34], features[31]) * regr_syy(features[34], features[31]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[34], features[31]) / sqrt(regr_sxx(features[34], features[31]) * regr_syy(features[34], features[31])))) END}, {'a': 30, 'b': 34, 'c': CASE WHEN regr_sxx(features[35], features[31]) * regr_syy(features[35], features[31]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[35], features[31]) / sqrt(regr_sxx(features[35], features[31]) * regr_syy(features[35], features[31])))) END}, {'a': 30, 'b': 35, 'c': CASE WHEN regr_sxx(features[36], features[31]) * regr_syy(features[36], features[31]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[36], features[31]) / sqrt(regr_sxx(features[36], features[31]) * regr_syy(features[36], features[31])))) END}, {'a': 30, 'b': 36, 'c': CASE WHEN regr_sxx(features[37], features[31]) * regr_syy(features[37], features[31]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[37], features[31]) / sqrt(regr_sxx(features[37], features[31]) * regr_syy(features[37], features[31])))) END}, {'a': 30, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[31]) * regr_syy(features[38], features[31]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[31]) / sqrt(regr_sxx(features[38], features[31]) * regr_syy(features[38], features[31])))) END}, {'a': 31, 'b': 32, 'c': CASE WHEN regr_sxx(features[33], features[32]) * regr_syy(features[33], features[32]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[33], features[32]) / sqrt(regr_sxx(features[33], features[32]) * regr_syy(features[33], features[32])))) END}, {'a': 31, 'b': 33, 'c': CASE WHEN regr_sxx(features[34], features[32]) * regr_syy(features[34], features[32]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[34], features[32]) / sqrt(regr_sxx(features[34], features[32]) * regr_syy(features[34], features[32])))) END}, {'a': 31, 'b': 34, 'c': CASE WHEN regr_sxx(features[35], features[32]) * regr_syy(features[35], features[32]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[35], features[32]) / sqrt(regr_sxx(features[35], features[32]) * regr_syy(features[35], features[32])))) END}, {'a': 31, 'b': 35, 'c': CASE WHEN regr_sxx(features[36], features[32]) * regr_syy(features[36], features[32]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[36], features[32]) / sqrt(regr_sxx(features[36], features[32]) * regr_syy(features[36], features[32])))) END}, {'a': 31, 'b': 36, 'c': CASE WHEN regr_sxx(features[37], features[32]) * regr_syy(features[37], features[32]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[37], features[32]) / sqrt(regr_sxx(features[37], features[32]) * regr_syy(features[37], features[32])))) END}, {'a': 31, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[32]) * regr_syy(features[38], features[32]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[32]) / sqrt(regr_sxx(features[38], features[32]) * regr_syy(features[38], features[32])))) END}, {'a': 32, 'b': 33, 'c': CASE WHEN regr_sxx(features[34], features[33]) * regr_syy(features[34], features[33]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[34], features[33]) / sqrt(regr_sxx(features[34], features[33]) * regr_syy(features[34], features[33])))) END}, {'a': 32, 'b': 34, 'c': CASE WHEN regr_sxx(features[35], features[33]) * regr_syy(features[35], features[33]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[35], features[33]) / sqrt(regr_sxx(features[35], features[33]) * regr_syy(features[35], features[33])))) END}, {'a': 32, 'b': 35, 'c': CASE WHEN regr_sxx(features[36], features[33]) * regr_syy(features[36], features[33]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[36], features[33]) / sqrt(regr_sxx(features[36], features[33]) * regr_syy(features[36], features[33])))) END}, {'a': 32, 'b': 36, 'c': CASE WHEN regr_sxx(features[37], features[33]) * regr_syy(features[37], features[33]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[37], features[33]) / sqrt(regr_sxx(features[37], features[33]) * regr_syy(features[37], features[33])))) END}, {'a': 32, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[33]) * regr_syy(features[38], features[33]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[33]) / sqrt(regr_sxx(features[38], features[33]) * regr_syy(features[38], features[33])))) END}, {'a': 33, 'b': 34, 'c': CASE WHEN regr_sxx(features[35], features[34]) * regr_syy(features[35], features[34]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[35], features[34]) / sqrt(regr_sxx(features[35], features[34]) * regr_syy(features[35], features[34])))) END}, {'a': 33, 'b': 35, 'c': CASE WHEN regr_sxx(features[36], features[34]) * regr_syy(features[36], features[34]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[36], features[34]) / sqrt(regr_sxx(features[36], features[34]) * regr_syy(features[36], features[34])))) END}, {'a': 33, 'b': 36, 'c': CASE WHEN regr_sxx(features[37], features[34]) * regr_syy(features[37], features[34]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[37], features[34]) / sqrt(regr_sxx(features[37], features[34]) * regr_syy(features[37], features[34])))) END}, {'a': 33, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[34]) * regr_syy(features[38], features[34]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[34]) / sqrt(regr_sxx(features[38], features[34]) * regr_syy(features[38], features[34])))) END}, {'a': 34, 'b': 35, 'c': CASE WHEN regr_sxx(features[36], features[35]) * regr_syy(features[36], features[35]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[36], features[35]) / sqrt(regr_sxx(features[36], features[35]) * regr_syy(features[36], features[35])))) END}, {'a': 34, 'b': 36, 'c': CASE WHEN regr_sxx(features[37], features[35]) * regr_syy(features[37], features[35]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[37], features[35]) / sqrt(regr_sxx(features[37], features[35]) * regr_syy(features[37], features[35])))) END}, {'a': 34, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[35]) * regr_syy(features[38], features[35]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[35]) / sqrt(regr_sxx(features[38], features[35]) * regr_syy(features[38], features[35])))) END}, {'a': 35, 'b': 36, 'c': CASE WHEN regr_sxx(features[37], features[36]) * regr_syy(features[37], features[36]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[37], features[36]) / sqrt(regr_sxx(features[37], features[36]) * regr_syy(features[37], features[36])))) END}, {'a': 35, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[36]) * regr_syy(features[38], features[36]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[36]) / sqrt(regr_sxx(features[38], features[36]) * regr_syy(features[38], features[36])))) END}, {'a': 36, 'b': 37, 'c': CASE WHEN regr_sxx(features[38], features[37]) * regr_syy(features[38], features[37]) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(features[38], features[37]) / sqrt(regr_sxx(features[38], features[37]) * regr_syy(features[38], features[37])))) END}] AS l FROM recs)
SELECT CAST(x.a AS INTEGER) AS feature_a, CAST(x.b AS INTEGER) AS feature_b, CAST(x.c AS DOUBLE) AS corr FROM (SELECT unnest(l) AS x FROM agg)
