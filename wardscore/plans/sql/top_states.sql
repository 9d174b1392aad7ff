SELECT * FROM $top_states_with_overall
QUALIFY row_no < max(row_no) OVER ()
