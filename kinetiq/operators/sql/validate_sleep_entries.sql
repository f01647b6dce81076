-- Sorted names of the rules each confirmed sleep window breaks; empty when it is valid.
SELECT export_id, entry_pos,
       list_sort(list_filter([
           CASE WHEN cal_date IS NULL THEN 'calendar_date' END,
           CASE WHEN end_ts <= start_ts THEN 'order' END,
           CASE WHEN awakeSleepSeconds < 0 OR deepSleepSeconds < 0 OR lightSleepSeconds < 0
                  OR remSleepSeconds < 0 OR unmeasurableSeconds < 0 THEN 'durations' END,
           CASE WHEN averageRespiration < 0 OR highestRespiration < 0 OR lowestRespiration < 0
                  OR (averageRespiration IS NOT NULL AND TRY_CAST(averageRespiration AS DECIMAL(5,2)) IS NULL)
                  OR (highestRespiration IS NOT NULL AND TRY_CAST(highestRespiration AS DECIMAL(5,2)) IS NULL)
                  OR (lowestRespiration IS NOT NULL AND TRY_CAST(lowestRespiration AS DECIMAL(5,2)) IS NULL)
                THEN 'respiration' END,
           CASE WHEN length(sleepWindowConfirmationType) > 50 THEN 'type' END
       ], lambda x: x IS NOT NULL)) AS reasons
FROM ({{_parsed_sleep_entries}})
