WITH s AS (SELECT avg(features[1]) AS m1, stddev_samp(features[1]) AS s1, avg(features[2]) AS m2, stddev_samp(features[2]) AS s2, avg(features[3]) AS m3, stddev_samp(features[3]) AS s3, avg(features[4]) AS m4, stddev_samp(features[4]) AS s4, avg(features[5]) AS m5, stddev_samp(features[5]) AS s5, avg(features[6]) AS m6, stddev_samp(features[6]) AS s6, avg(features[7]) AS m7, stddev_samp(features[7]) AS s7, avg(features[8]) AS m8, stddev_samp(features[8]) AS s8, avg(features[9]) AS m9, stddev_samp(features[9]) AS s9, avg(features[10]) AS m10, stddev_samp(features[10]) AS s10, avg(features[11]) AS m11, stddev_samp(features[11]) AS s11, avg(features[12]) AS m12, stddev_samp(features[12]) AS s12, avg(features[13]) AS m13, stddev_samp(features[13]) AS s13, avg(features[14]) AS m14, stddev_samp(features[14]) AS s14, avg(features[15]) AS m15, stddev_samp(features[15]) AS s15, avg(features[16]) AS m16, stddev_samp(features[16]) AS s16, avg(features[17]) AS m17, stddev_samp(features[17]) AS s17, avg(features[18]) AS m18, stddev_samp(features[18]) AS s18, avg(features[19]) AS m19, stddev_samp(features[19]) AS s19, avg(features[20]) AS m20, stddev_samp(features[20]) AS s20, avg(features[21]) AS m21, stddev_samp(features[21]) AS s21, avg(features[22]) AS m22, stddev_samp(features[22]) AS s22, avg(features[23]) AS m23, stddev_samp(features[23]) AS s23, avg(features[24]) AS m24, stddev_samp(features[24]) AS s24, avg(features[25]) AS m25, stddev_samp(features[25]) AS s25, avg(features[26]) AS m26, stddev_samp(features[26]) AS s26, avg(features[27]) AS m27, stddev_samp(features[27]) AS s27, avg(features[28]) AS m28, stddev_samp(features[28]) AS s28, avg(features[29]) AS m29, stddev_samp(features[29]) AS s29, avg(features[30]) AS m30, stddev_samp(features[30]) AS s30, avg(features[31]) AS m31, stddev_samp(features[31]) AS s31, avg(features[32]) AS m32, stddev_samp(features[32]) AS s32, avg(features[33]) AS m33, stddev_samp(features[33]) AS s33, avg(features[34]) AS m34, stddev_samp(features[34]) AS s34, avg(features[35]) AS m35, stddev_samp(features[35]) AS s35, avg(features[36]) AS m36, stddev_samp(features[36]) AS s36, avg(features[37]) AS m37, stddev_samp(features[37]) AS s37, avg(features[38]) AS m38, stddev_samp(features[38]) AS s38 FROM train)
SELECT r.line_no, r.source, r.label, [CASE WHEN r.features[1] IS NULL THEN NULL WHEN s.s1 IS NULL OR s.s1 = 0 THEN 0.0 ELSE (r.features[1] - s.m1) / s.s1 END, CASE WHEN r.features[2] IS NULL THEN NULL WHEN s.s2 IS NULL OR s.s2 = 0 THEN 0.0 ELSE (r.features[2] - s.m2) / s.s2 END, CASE WHEN r.features[3] IS NULL THEN NULL WHEN s.s3 IS NULL OR s.s3 = 0 THEN 0.0 ELSE (r.features[3] - s.m3) / s.s3 END, CASE WHEN r.features[4] IS NULL THEN NULL WHEN s.s4 IS NULL OR s.s4 = 0 THEN 0.0 ELSE (r.features[4] - s.m4) / s.s4 END, CASE WHEN r.features[5] IS NULL THEN NULL WHEN s.s5 IS NULL OR s.s5 = 0 THEN 0.0 ELSE (r.features[5] - s.m5) / s.s5 END, CASE WHEN r.features[6] IS NULL THEN NULL WHEN s.s6 IS NULL OR s.s6 = 0 THEN 0.0 ELSE (r.features[6] - s.m6) / s.s6 END, CASE WHEN r.features[7] IS NULL THEN NULL WHEN s.s7 IS NULL OR s.s7 = 0 THEN 0.0 ELSE (r.features[7] - s.m7) / s.s7 END, CASE WHEN r.features[8] IS NULL THEN NULL WHEN s.s8 IS NULL OR s.s8 = 0 THEN 0.0 ELSE (r.features[8] - s.m8) / s.s8 END, CASE WHEN r.features[9] IS NULL THEN NULL WHEN s.s9 IS NULL OR s.s9 = 0 THEN 0.0 ELSE (r.features[9] - s.m9) / s.s9 END, CASE WHEN r.features[10] IS NULL THEN NULL WHEN s.s10 IS NULL OR s.s10 = 0 THEN 0.0 ELSE (r.features[10] - s.m10) / s.s10 END, CASE WHEN r.features[11] IS NULL THEN NULL WHEN s.s11 IS NULL OR s.s11 = 0 THEN 0.0 ELSE (r.features[11] - s.m11) / s.s11 END, CASE WHEN r.features[12] IS NULL THEN NULL WHEN s.s12 IS NULL OR s.s12 = 0 THEN 0.0 ELSE (r.features[12] - s.m12) / s.s12 END, CASE WHEN r.features[13] IS NULL THEN NULL WHEN s.s13 IS NULL OR s.s13 = 0 THEN 0.0 ELSE (r.features[13] - s.m13) / s.s13 END, CASE WHEN r.features[14] IS NULL THEN NULL WHEN s.s14 IS NULL OR s.s14 = 0 THEN 0.0 ELSE (r.features[14] - s.m14) / s.s14 END, CASE WHEN r.features[15] IS NULL THEN NULL WHEN s.s15 IS NULL OR s.s15 = 0 THEN 0.0 ELSE (r.features[15] - s.m15) / s.s15 END, CASE WHEN r.features[16] IS NULL THEN NULL WHEN s.s16 IS NULL OR s.s16 = 0 THEN 0.0 ELSE (r.features[16] - s.m16) / s.s16 END, CASE WHEN r.features[17] IS NULL THEN NULL WHEN s.s17 IS NULL OR s.s17 = 0 THEN 0.0 ELSE (r.features[17] - s.m17) / s.s17 END, CASE WHEN r.features[18] IS NULL THEN NULL WHEN s.s18 IS NULL OR s.s18 = 0 THEN 0.0 ELSE (r.features[18] - s.m18) / s.s18 END, CASE WHEN r.features[19] IS NULL THEN NULL WHEN s.s19 IS NULL OR s.s19 = 0 THEN 0.0 ELSE (r.features[19] - s.m19) / s.s19 END, CASE WHEN r.features[20] IS NULL THEN NULL WHEN s.s20 IS NULL OR s.s20 = 0 THEN 0.0 ELSE (r.features[20] - s.m20) / s.s20 END, CASE WHEN r.features[21] IS NULL THEN NULL WHEN s.s21 IS NULL OR s.s21 = 0 THEN 0.0 ELSE (r.features[21] - s.m21) / s.s21 END, CASE WHEN r.features[22] IS NULL THEN NULL WHEN s.s22 IS NULL OR s.s22 = 0 THEN 0.0 ELSE (r.features[22] - s.m22) / s.s22 END, CASE WHEN r.features[23] IS NULL THEN NULL WHEN s.s23 IS NULL OR s.s23 = 0 THEN 0.0 ELSE (r.features[23] - s.m23) / s.s23 END, CASE WHEN r.features[24] IS NULL THEN NULL WHEN s.s24 IS NULL OR s.s24 = 0 THEN 0.0 ELSE (r.features[24] - s.m24) / s.s24 END, CASE WHEN r.features[25] IS NULL THEN NULL WHEN s.s25 IS NULL OR s.s25 = 0 THEN 0.0 ELSE (r.features[25] - s.m25) / s.s25 END, CASE WHEN r.features[26] IS NULL THEN NULL WHEN s.s26 IS NULL OR s.s26 = 0 THEN 0.0 ELSE (r.features[26] - s.m26) / s.s26 END, CASE WHEN r.features[27] IS NULL THEN NULL WHEN s.s27 IS NULL OR s.s27 = 0 THEN 0.0 ELSE (r.features[27] - s.m27) / s.s27 END, CASE WHEN r.features[28] IS NULL THEN NULL WHEN s.s28 IS NULL OR s.s28 = 0 THEN 0.0 ELSE (r.features[28] - s.m28) / s.s28 END, CASE WHEN r.features[29] IS NULL THEN NULL WHEN s.s29 IS NULL OR s.s29 = 0 THEN 0.0 ELSE (r.features[29] - s.m29) / s.s29 END, CASE WHEN r.features[30] IS NULL THEN NULL WHEN s.s30 IS NULL OR s.s30 = 0 THEN 0.0 ELSE (r.features[30] - s.m30) / s.s30 END, CASE WHEN r.features[31] IS NULL THEN NULL WHEN s.s31 IS NULL OR s.s31 = 0 THEN 0.0 ELSE (r.features[31] - s.m31) / s.s31 END, CASE WHEN r.features[32] IS NULL THEN NULL WHEN s.s32 IS NULL OR s.s32 = 0 THEN 0.0 ELSE (r.features[32] - s.m32) / s.s32 END, CASE WHEN r.features[33] IS NULL THEN NULL WHEN s.s33 IS NULL OR s.s33 = 0 THEN 0.0 ELSE (r.features[33] - s.m33) / s.s33 END, CASE WHEN r.features[34] IS NULL THEN NULL WHEN s.s34 IS NULL OR s.s34 = 0 THEN 0.0 ELSE (r.features[34] - s.m34) / s.s34 END, CASE WHEN r.features[35] IS NULL THEN NULL WHEN s.s35 IS NULL OR s.s35 = 0 THEN 0.0 ELSE (r.features[35] - s.m35) / s.s35 END, CASE WHEN r.features[36] IS NULL THEN NULL WHEN s.s36 IS NULL OR s.s36 = 0 THEN 0.0 ELSE (r.features[36] - s.m36) / s.s36 END, CASE WHEN r.features[37] IS NULL THEN NULL WHEN s.s37 IS NULL OR s.s37 = 0 THEN 0.0 ELSE (r.features[37] - s.m37) / s.s37 END, CASE WHEN r.features[38] IS NULL THEN NULL WHEN s.s38 IS NULL OR s.s38 = 0 THEN 0.0 ELSE (r.features[38] - s.m38) / s.s38 END] AS features FROM recs r, s
