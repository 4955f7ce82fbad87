SELECT Id, pos_hits, neg_hits,
  CASE WHEN pos_hits > neg_hits THEN 'P' WHEN neg_hits > pos_hits THEN 'N' ELSE 'NONE' END AS prediction
FROM lexicon_hits
