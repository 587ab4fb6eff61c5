-- Peak daypart and dayparts above a quarter of calls per serving row.
SELECT subscriberid,
       CASE WHEN voice_morning_calls >= voice_evening_calls AND voice_morning_calls >= voice_night_calls THEN 'Morning' WHEN voice_evening_calls >= voice_night_calls THEN 'Evening' ELSE 'Night' END AS peak,
       list_filter([CASE WHEN (voice_morning_calls + voice_evening_calls + voice_night_calls) > 0 AND CAST(voice_morning_calls AS DOUBLE) / (voice_morning_calls + voice_evening_calls + voice_night_calls) > 0.25 THEN 'Morning' END, CASE WHEN (voice_morning_calls + voice_evening_calls + voice_night_calls) > 0 AND CAST(voice_evening_calls AS DOUBLE) / (voice_morning_calls + voice_evening_calls + voice_night_calls) > 0.25 THEN 'Evening' END, CASE WHEN (voice_morning_calls + voice_evening_calls + voice_night_calls) > 0 AND CAST(voice_night_calls AS DOUBLE) / (voice_morning_calls + voice_evening_calls + voice_night_calls) > 0.25 THEN 'Night' END], lambda x: x IS NOT NULL) AS active_dayparts
FROM serving
