SELECT line_no, CASE WHEN CAST(('0x' || substr(md5(CAST(line_no AS VARCHAR) || ':42'), 1, 8)) AS BIGINT) / 4294967296.0 < 0.2
                    THEN 'test' ELSE 'fit' END AS side
FROM train
