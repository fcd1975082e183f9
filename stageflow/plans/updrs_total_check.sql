-- Rated records whose motor total differs from the item sum.
WITH cur AS (
    SELECT * FROM visit_records
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY exported_at DESC) = 1
),
r AS (
    SELECT record_id, site_code, CAST(trim(updrs_iii_total) AS INTEGER) AS updrs_iii_total, TRY_CAST(trim(u_speech) AS INTEGER) + TRY_CAST(trim(u_facial_expression) AS INTEGER) + TRY_CAST(trim(u_tremor_head) AS INTEGER) + TRY_CAST(trim(u_rest_tremor_rue) AS INTEGER) + TRY_CAST(trim(u_rest_tremor_lue) AS INTEGER) + TRY_CAST(trim(u_rest_tremor_rle) AS INTEGER) + TRY_CAST(trim(u_rest_tremor_lle) AS INTEGER) + TRY_CAST(trim(u_action_tremor_r) AS INTEGER) + TRY_CAST(trim(u_action_tremor_l) AS INTEGER) + TRY_CAST(trim(u_rigidity_neck) AS INTEGER) + TRY_CAST(trim(u_rigidity_rue) AS INTEGER) + TRY_CAST(trim(u_rigidity_lue) AS INTEGER) + TRY_CAST(trim(u_rigidity_rle) AS INTEGER) + TRY_CAST(trim(u_rigidity_lle) AS INTEGER) + TRY_CAST(trim(u_finger_taps_r) AS INTEGER) + TRY_CAST(trim(u_finger_taps_l) AS INTEGER) + TRY_CAST(trim(u_hand_movements_r) AS INTEGER) + TRY_CAST(trim(u_hand_movements_l) AS INTEGER) + TRY_CAST(trim(u_rapid_alternating_r) AS INTEGER) + TRY_CAST(trim(u_rapid_alternating_l) AS INTEGER) + TRY_CAST(trim(u_leg_agility_r) AS INTEGER) + TRY_CAST(trim(u_leg_agility_l) AS INTEGER) + TRY_CAST(trim(u_arising_from_chair) AS INTEGER) + TRY_CAST(trim(u_posture) AS INTEGER) + TRY_CAST(trim(u_gait) AS INTEGER) + TRY_CAST(trim(u_postural_stability) AS INTEGER) + TRY_CAST(trim(u_body_bradykinesia) AS INTEGER) AS item_sum
    FROM cur WHERE regexp_full_match(trim(updrs_iii_total), '[0-9]+') AND regexp_full_match(trim(u_speech), '[0-4]') AND regexp_full_match(trim(u_facial_expression), '[0-4]') AND regexp_full_match(trim(u_tremor_head), '[0-4]') AND regexp_full_match(trim(u_rest_tremor_rue), '[0-4]') AND regexp_full_match(trim(u_rest_tremor_lue), '[0-4]') AND regexp_full_match(trim(u_rest_tremor_rle), '[0-4]') AND regexp_full_match(trim(u_rest_tremor_lle), '[0-4]') AND regexp_full_match(trim(u_action_tremor_r), '[0-4]') AND regexp_full_match(trim(u_action_tremor_l), '[0-4]') AND regexp_full_match(trim(u_rigidity_neck), '[0-4]') AND regexp_full_match(trim(u_rigidity_rue), '[0-4]') AND regexp_full_match(trim(u_rigidity_lue), '[0-4]') AND regexp_full_match(trim(u_rigidity_rle), '[0-4]') AND regexp_full_match(trim(u_rigidity_lle), '[0-4]') AND regexp_full_match(trim(u_finger_taps_r), '[0-4]') AND regexp_full_match(trim(u_finger_taps_l), '[0-4]') AND regexp_full_match(trim(u_hand_movements_r), '[0-4]') AND regexp_full_match(trim(u_hand_movements_l), '[0-4]') AND regexp_full_match(trim(u_rapid_alternating_r), '[0-4]') AND regexp_full_match(trim(u_rapid_alternating_l), '[0-4]') AND regexp_full_match(trim(u_leg_agility_r), '[0-4]') AND regexp_full_match(trim(u_leg_agility_l), '[0-4]') AND regexp_full_match(trim(u_arising_from_chair), '[0-4]') AND regexp_full_match(trim(u_posture), '[0-4]') AND regexp_full_match(trim(u_gait), '[0-4]') AND regexp_full_match(trim(u_postural_stability), '[0-4]') AND regexp_full_match(trim(u_body_bradykinesia), '[0-4]')
)
SELECT record_id, site_code, updrs_iii_total, item_sum, updrs_iii_total - item_sum AS difference FROM r
WHERE updrs_iii_total <> item_sum
