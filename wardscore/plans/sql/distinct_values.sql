SELECT DISTINCT survey_response_rate_percent FROM survey_raw
