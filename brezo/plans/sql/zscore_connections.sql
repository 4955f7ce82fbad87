WITH s AS (SELECT avg(features[1]) AS m1, stddev_pop(features[1]) AS s1, avg(features[2]) AS m2, stddev_pop(features[2]) AS s2, avg(features[3]) AS m3, stddev_pop(features[3]) AS s3, avg(features[4]) AS m4, stddev_pop(features[4]) AS s4, avg(features[5]) AS m5, stddev_pop(features[5]) AS s5, avg(features[6]) AS m6, stddev_pop(features[6]) AS s6, avg(features[7]) AS m7, stddev_pop(features[7]) AS s7, avg(features[8]) AS m8, stddev_pop(features[8]) AS s8, avg(features[9]) AS m9, stddev_pop(features[9]) AS s9, avg(features[10]) AS m10, stddev_pop(features[10]) AS s10, avg(features[11]) AS m11, stddev_pop(features[11]) AS s11, avg(features[12]) AS m12, stddev_pop(features[12]) AS s12, avg(features[13]) AS m13, stddev_pop(features[13]) AS s13, avg(features[14]) AS m14, stddev_pop(features[14]) AS s14, avg(features[15]) AS m15, stddev_pop(features[15]) AS s15, avg(features[16]) AS m16, stddev_pop(features[16]) AS s16, avg(features[17]) AS m17, stddev_pop(features[17]) AS s17, avg(features[18]) AS m18, stddev_pop(features[18]) AS s18, avg(features[19]) AS m19, stddev_pop(features[19]) AS s19, avg(features[20]) AS m20, stddev_pop(features[20]) AS s20, avg(features[21]) AS m21, stddev_pop(features[21]) AS s21, avg(features[22]) AS m22, stddev_pop(features[22]) AS s22, avg(features[23]) AS m23, stddev_pop(features[23]) AS s23, avg(features[24]) AS m24, stddev_pop(features[24]) AS s24, avg(features[25]) AS m25, stddev_pop(features[25]) AS s25, avg(features[26]) AS m26, stddev_pop(features[26]) AS s26, avg(features[27]) AS m27, stddev_pop(features[27]) AS s27, avg(features[28]) AS m28, stddev_pop(features[28]) AS s28, avg(features[29]) AS m29, stddev_pop(features[29]) AS s29, avg(features[30]) AS m30, stddev_pop(features[30]) AS s30, avg(features[31]) AS m31, stddev_pop(features[31]) AS s31, avg(features[32]) AS m32, stddev_pop(features[32]) AS s32, avg(features[33]) AS m33, stddev_pop(features[33]) AS s33, avg(features[34]) AS m34, stddev_pop(features[34]) AS s34, avg(features[35]) AS m35, stddev_pop(features[35]) AS s35, avg(features[36]) AS m36, stddev_pop(features[36]) AS s36, avg(features[37]) AS m37, stddev_pop(features[37]) AS s37, avg(features[38]) AS m38, stddev_pop(features[38]) AS s38 FROM train)
SELECT r.line_no, r.source, r.label, [(r.features[1] - s.m1) / (s.s1 + 1e-9), (r.features[2] - s.m2) / (s.s2 + 1e-9), (r.features[3] - s.m3) / (s.s3 + 1e-9), (r.features[4] - s.m4) / (s.s4 + 1e-9), (r.features[5] - s.m5) / (s.s5 + 1e-9), (r.features[6] - s.m6) / (s.s6 + 1e-9), (r.features[7] - s.m7) / (s.s7 + 1e-9), (r.features[8] - s.m8) / (s.s8 + 1e-9), (r.features[9] - s.m9) / (s.s9 + 1e-9), (r.features[10] - s.m10) / (s.s10 + 1e-9), (r.features[11] - s.m11) / (s.s11 + 1e-9), (r.features[12] - s.m12) / (s.s12 + 1e-9), (r.features[13] - s.m13) / (s.s13 + 1e-9), (r.features[14] - s.m14) / (s.s14 + 1e-9), (r.features[15] - s.m15) / (s.s15 + 1e-9), (r.features[16] - s.m16) / (s.s16 + 1e-9), (r.features[17] - s.m17) / (s.s17 + 1e-9), (r.features[18] - s.m18) / (s.s18 + 1e-9), (r.features[19] - s.m19) / (s.s19 + 1e-9), (r.features[20] - s.m20) / (s.s20 + 1e-9), (r.features[21] - s.m21) / (s.s21 + 1e-9), (r.features[22] - s.m22) / (s.s22 + 1e-9), (r.features[23] - s.m23) / (s.s23 + 1e-9), (r.features[24] - s.m24) / (s.s24 + 1e-9), (r.features[25] - s.m25) / (s.s25 + 1e-9), (r.features[26] - s.m26) / (s.s26 + 1e-9), (r.features[27] - s.m27) / (s.s27 + 1e-9), (r.features[28] - s.m28) / (s.s28 + 1e-9), (r.features[29] - s.m29) / (s.s29 + 1e-9), (r.features[30] - s.m30) / (s.s30 + 1e-9), (r.features[31] - s.m31) / (s.s31 + 1e-9), (r.features[32] - s.m32) / (s.s32 + 1e-9), (r.features[33] - s.m33) / (s.s33 + 1e-9), (r.features[34] - s.m34) / (s.s34 + 1e-9), (r.features[35] - s.m35) / (s.s35 + 1e-9), (r.features[36] - s.m36) / (s.s36 + 1e-9), (r.features[37] - s.m37) / (s.s37 + 1e-9), (r.features[38] - s.m38) / (s.s38 + 1e-9)] AS features FROM recs r, s
