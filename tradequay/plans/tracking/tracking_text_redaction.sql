-- uses: masked_texts
SELECT express_no, change_time, description_masked FROM track_points LEFT JOIN masked_texts USING (description)
