SELECT score, lower(label) || ' - linear mean score' AS phrase
FROM (VALUES
    ('nurse_score', 'Nurse communication'),
    ('clean_score', 'Cleanliness'),
    ('doctor_score', 'Doctor communication'),
    ('staff_score', 'Staff responsiveness'),
    ('quiet_score', 'Quietness'),
    ('med_communication_score', 'Communication about medicines'),
    ('discharge_score', 'Discharge information'),
    ('care_transition_score', 'Care transition'),
    ('overall_score', 'Overall hospital rating'),
    ('recommend_score', 'Recommend hospital')
) AS labels (score, label)
