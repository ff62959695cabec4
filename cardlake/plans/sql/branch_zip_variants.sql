SELECT branch_code, branch_zip AS zip_strict,
       coalesce(CAST(raw_zip AS VARCHAR), '99999') AS zip_fill,
       CASE WHEN raw_zip BETWEEN 1000 AND 9999 THEN lpad(CAST(raw_zip AS VARCHAR), 5, '0')
            WHEN raw_zip BETWEEN 10000 AND 99999 THEN CAST(raw_zip AS VARCHAR)
            ELSE '99999' END AS zip_pad
FROM branches
