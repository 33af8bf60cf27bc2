-- The rows that places.decode_locations must return.
SELECT row_id, export_id, state_decoded AS state, lga_decoded AS lga, ward_decoded AS ward,
       community_decoded AS community,
       (state_decoded IS DISTINCT FROM states)::INTEGER + (lga_decoded IS DISTINCT FROM lgas)::INTEGER
       + (ward_decoded IS DISTINCT FROM wards)::INTEGER + (community_decoded IS DISTINCT FROM community_name)::INTEGER
           AS changed_count
FROM decoded_households
