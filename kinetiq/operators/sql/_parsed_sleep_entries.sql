-- Confirmed sleep windows with dates and times parsed (cal_date, start_ts, end_ts): ISO dates, ISO date-times with 'T' or a
-- blank, or digits as epoch milliseconds.
WITH r AS ({{read_sleep_exports}})
SELECT r.*,
       CASE WHEN regexp_matches(calendarDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(calendarDate AS DATE) END
           AS cal_date,
       CASE WHEN regexp_matches(sleepStartTimestampGMT, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?$')
                THEN TRY_CAST(replace(sleepStartTimestampGMT, ' ', 'T') AS TIMESTAMP)
            WHEN regexp_matches(sleepStartTimestampGMT, '^[0-9]+$')
                THEN epoch_ms(TRY_CAST(sleepStartTimestampGMT AS BIGINT)) END AS start_ts,
       CASE WHEN regexp_matches(sleepEndTimestampGMT, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?$')
                THEN TRY_CAST(replace(sleepEndTimestampGMT, ' ', 'T') AS TIMESTAMP)
            WHEN regexp_matches(sleepEndTimestampGMT, '^[0-9]+$')
                THEN epoch_ms(TRY_CAST(sleepEndTimestampGMT AS BIGINT)) END AS end_ts
FROM r
WHERE regexp_matches(lower(sleepWindowConfirmationType), 'enhanced|auto')
