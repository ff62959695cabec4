SELECT r.BRANCH_CODE, r.BRANCH_NAME, r.BRANCH_STREET, r.BRANCH_CITY, r.BRANCH_STATE, r.BRANCH_ZIP,
       r.BRANCH_PHONE, r.LAST_UPDATED,
       CASE WHEN r.BRANCH_CODE IS NULL THEN 'null_key' ELSE 'conflicting_key' END AS reason
FROM raw_branch r
WHERE r.BRANCH_CODE IS NULL OR r.BRANCH_CODE IN (SELECT BRANCH_CODE FROM br_v WHERE nv > 1)
