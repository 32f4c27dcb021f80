-- uses: monthly_complaints
SELECT this.*,
    sum(if(date_diff('month', past.month_start, this.month_start) = 12, past.complaint_count, 0))::BIGINT
        AS year_earlier_count,
    sum(past.complaint_count)::BIGINT - year_earlier_count AS trailing_year_count,
    this.complaint_count / nullif(year_earlier_count, 0) AS year_ratio
FROM monthly_complaints AS this JOIN monthly_complaints AS past
    ON past.zip_code = this.zip_code AND date_diff('month', past.month_start, this.month_start) BETWEEN 0 AND 12
GROUP BY this.zip_code, this.month_start, this.complaint_count
