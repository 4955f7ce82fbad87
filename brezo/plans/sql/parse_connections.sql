SELECT line_no, source, protocol, service, flag, label, CAST(attack AS INTEGER) AS attack, features FROM recs
