SELECT * FROM report_summaries
