-- The rows that surveys.mortality_household_silver must return.
SELECT row_id, export_id, root AS root_uuid, state_placed AS state, lga_placed AS lga, ward_placed AS ward,
       community_placed AS community, @band(hh_category) AS household_no_category,
       @integer_text(household_no) AS household_number, @yes_no(signed_consent) AS consent,
       @capitalized(h.settlement_type) AS settlement_type,
       @flag(q_western_quranic, 'Yes', 'No') AS education_type_quranic,
       @wall_clock(starttime) AS start_time, @time_of_day(h.start_time) AS start_clock, _id AS submission_id
FROM placed_households h
