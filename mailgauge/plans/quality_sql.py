"""DuckDB SQL equivalents of the jobs in ``plans.quality``."""

DEFECT_ROWS = (
    "SELECT filename, unnest(list_distinct(defects)) AS defect FROM mail_records"
)

DEFECT_SAMPLE = f"FROM ({DEFECT_ROWS}) ORDER BY filename, defect LIMIT 100"

DEFECTIVE_MESSAGES = "SELECT filename, defects FROM mail_records WHERE len(defects) > 0"

DEFECT_RATES_BY_FOLDER = """
    SELECT regexp_replace(filename, '/?[^/]*$', '') AS folder, count(*) AS n_messages,
           count(*) FILTER (len(defects) > 0) AS n_defective,
           n_defective / n_messages AS defect_rate,
           count(*) FILTER ('Missing subject' IN defects) AS n_no_subject,
           count(*) FILTER ('No or empty recipients!' IN defects) AS n_no_recipients,
           count(*) FILTER ('No or empty FROM field!' IN defects) AS n_no_sender,
           count(*) FILTER ('Missing date' IN defects) AS n_no_date
    FROM mail_records GROUP BY folder
"""

DUPLICATE_MESSAGES = """
    SELECT files[1] AS first_file, files[2:] AS other_files, len(files) AS n_files,
           (n_files - 1) * len(audience) AS surplus_deliveries
    FROM (
        SELECT sender, subject, sent_ms, list_sort(list_distinct(recipients)) AS audience,
               list_sort(list(filename)) AS files
        FROM mail_records WHERE sent_ms IS NOT NULL GROUP BY ALL
    )
    WHERE n_files > 1
"""

REDUNDANT_FILES = f"""
    SELECT unnest(other_files) AS filename, first_file, n_files FROM ({DUPLICATE_MESSAGES})
"""

TIME_SHIFTED_DUPLICATES = """
    WITH filed AS (
        SELECT sender, subject, list_sort(list_distinct(recipients)) AS audience, sent_ms,
               min(filename) AS filename, count(*) AS n_files
        FROM mail_records GROUP BY ALL
    ),
    recurring AS (
        SELECT unnest(files) AS filename FROM (
            SELECT list(filename) AS files, list_sort(list(sent_ms)) AS times FROM filed
            GROUP BY sender, subject, audience, (sent_ms % 3600000 + 3600000) % 3600000
        )
        WHERE times[-1] - times[1] > 14 * 3600000
    )
    SELECT later.filename, later.n_files, max_by(earlier.filename, earlier.sent_ms) AS earlier_file,
           min(later.sent_ms - earlier.sent_ms) // 3600000 AS shift_hours,
           bool_or(later.filename IN (FROM recurring)) AS recurs
    FROM filed later JOIN filed earlier USING (sender, subject, audience)
    WHERE later.sent_ms - earlier.sent_ms BETWEEN 1 AND 14 * 3600000
      AND (later.sent_ms - earlier.sent_ms) % 3600000 = 0
    GROUP BY ALL
"""
