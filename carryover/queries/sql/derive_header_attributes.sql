-- uses: staged
SELECT row_id,
       if(upper(attribute1_11i) = 'CUSTOM DECORATING', 'PIC', 'RMS') AS attribute1_r12,
       attribute2_11i AS attribute2_r12, concat('0', attribute3_11i) AS attribute3_r12,
       attribute4_11i AS attribute4_r12, attribute5_11i AS attribute5_r12, attribute6_11i AS attribute6_r12,
       attribute7_11i AS attribute7_r12, attribute8_11i AS attribute8_r12,
       coalesce(regexp_replace(attribute9_11i, '^([^-]*)- *CMD *(-.*)?$', '\1-PIC', 's'), attribute9_r12)
           AS attribute9_r12,
       attribute10_r12, attribute11_r12
FROM staged
WHERE pending AND record_type = 'header'
