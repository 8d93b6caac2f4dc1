-- uses: merge_keep_last
SELECT * EXCLUDE (outcome) FROM merge_keep_last WHERE outcome = 'inserted'
