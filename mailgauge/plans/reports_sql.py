"""DuckDB SQL equivalents of the jobs in ``plans.reports``."""

from mailgauge.plans.common_sql import REPLY_CTES, WITH_DELIVERIES, WITH_REPLIES
from mailgauge.plans.parsing_sql import PARSED_MESSAGES, STRUCTURAL_DEFECTS

_WITH_PARSED_MAIL = f"WITH messages AS MATERIALIZED ({PARSED_MESSAGES}), {REPLY_CTES}"

_COUNT_LINES = """
    FROM (VALUES (1, 1, ''), (1, 2, 'Daily Counts:'), (3, 1, '')) AS fixed(section, place, line)
    UNION ALL
    SELECT 2, row_number() OVER (ORDER BY recipient, sent_day NULLS FIRST),
           printf(' %7d : %s - %s', n, coalesce(sent_day::VARCHAR, 'null'), recipient)
    FROM daily_counts
    UNION ALL
    SELECT 4, if(kind = 'broadcast', 1, 2),
           if(kind = 'broadcast', 'Most Broadcasts Sent', 'Most Directs Received')
           || printf(': %s (%d)', address, n)
    FROM leaders WHERE rank = 1
"""

_REPLY_LINES = r"""
    SELECT rule, rank,
           printf(
               '%d: %s [PT%s%s] - %s [%s] <= %s [%s - %s]', rank,
               replace(strftime(epoch_ms(original_ms), '%Y-%m-%dT%H:%M:%S.%gZ'), '.000', ''),
               if(lag_ms >= 60000, (lag_ms // 60000) || 'M', ''),
               if(lag_ms % 60000 > 0, printf('%gS', lag_ms % 60000 / 1000), ''),
               original_subject, original_file, reply_subject,
               replace(strftime(epoch_ms(reply_ms), '%Y-%m-%dT%H:%M:%S.%gZ'), '.000', ''),
               reply_file
           ) AS line
    FROM ranked_pairs WHERE rule IN ('turn', 'first')
"""

_SELECT_NUMBERED_LINES = (
    "SELECT row_number() OVER (ORDER BY section, place) AS line_no, line"
)

COUNT_REPORT_LINES = f"{WITH_DELIVERIES} {_SELECT_NUMBERED_LINES} FROM ({_COUNT_LINES})"

REPLY_REPORT_LINES = f"{WITH_REPLIES} {_REPLY_LINES}"

MAIL_REPORT = f"""
    {_WITH_PARSED_MAIL}
    {_SELECT_NUMBERED_LINES} FROM (
        {_COUNT_LINES}
        UNION ALL
        VALUES (5, 1, ''), (5, 2, 'Fastest Replies:'), (7, 1, ''), (7, 2, 'Fastest Replies (2):'),
               (9, 1, ''), (9, 2, 'DEFECTS:')
        UNION ALL
        SELECT if(rule = 'turn', 6, 8), rank, line FROM ({_REPLY_LINES}) WHERE rank <= 5
        UNION ALL
        SELECT 10, row_number() OVER (ORDER BY filename, defect) AS place,
               printf('(%s,%s)', defect, filename)
        FROM (SELECT filename, unnest(defects) AS defect FROM messages) QUALIFY place <= 100
    )
"""

WORD_RULE_REPORT = f"""
    {_WITH_PARSED_MAIL}
    {_SELECT_NUMBERED_LINES} FROM (
        {_COUNT_LINES}
        UNION ALL
        VALUES (5, 1, ''), (5, 2, 'Fastest Replies:'), (7, 1, ''), (7, 2, 'DEFECTS:')
        UNION ALL
        SELECT 6, rank,
               printf(
                   '%d: %s%s%02d:%02d [0:%s] - %s [%s] <= %s [%s]', rank,
                   strftime(epoch_ms(reply_ms + reply_offset * 60000), '%Y-%m-%d %H:%M:%S'),
                   if(reply_offset < 0, '-', '+'), abs(reply_offset) // 60, abs(reply_offset) % 60,
                   strftime(epoch_ms(lag_ms), '%M:%S'),
                   reply_subject, reply_file, original_subject, original_file
               )
        FROM ranked_pairs WHERE rule = 'words' AND rank <= 5
        UNION ALL
        SELECT 8, row_number() OVER (ORDER BY filename),
               printf('%s: [%s]', filename, string_agg(defect, ', ' ORDER BY defect))
        FROM ({STRUCTURAL_DEFECTS}) GROUP BY filename
    )
"""
