-- Shipments with a row marked for another extraction.
-- uses: staged
SELECT DISTINCT shipment_header_id FROM staged WHERE status = 're-process'
