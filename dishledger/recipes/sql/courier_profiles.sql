-- The vehicle and zone in every readable courier record.
-- uses: courier_documents
SELECT record_id, courier_id, doc ->> '$.profile.vehicle' AS vehicle,
    try_cast(regexp_extract(doc ->> '$.profile.zone', '^-?(0|[1-9]\d*)$') AS INT) AS zone
FROM courier_documents WHERE doc IS NOT NULL
