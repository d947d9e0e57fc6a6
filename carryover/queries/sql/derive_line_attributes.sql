-- uses: staged
SELECT row_id, attribute1_r12_txn, attribute2_r12_txn, NULL::VARCHAR AS attribute3_r12_txn,
       attribute3_11i_txn AS attribute4_r12_txn, attribute5_r12_txn, attribute6_r12_txn,
       NULL::VARCHAR AS attribute7_r12_txn, attribute8_11i_txn AS attribute8_r12_txn, attribute9_r12_txn,
       attribute6_11i_txn AS attribute10_r12_txn, nullif(attribute5_11i_txn, 'R') AS attribute11_r12_txn,
       attribute12_r12_txn, attribute11_11i_txn AS attribute13_r12_txn, attribute4_11i_txn AS attribute14_r12_txn
FROM staged
WHERE pending AND record_type = 'line'
