"""DuckDB SQL equivalents of the jobs in ``plans.parsing``.

SQL has limited codec support, so encoded words are decoded only for UTF-8, ASCII and Latin-1.
"""

_HEADER_CTES = r"""
    mail AS (
        SELECT filename, string_split_regex(raw_text, '(^|\r?\n)\r?\n|\r?\n$')[1] AS cut,
               if(regexp_matches(raw_text, '^\r?\n'), '', cut) AS block
        FROM mail_files WHERE raw_text <> '' AND ends_with(filename, '.txt')
    ),
    unfolded AS (
        SELECT filename,
               [
                   {name: lower(split_part(line, ':', 1)),
                    value: regexp_replace(line, '^[^:]*:[ \t]*', '')}
                   FOR line IN string_split_regex(
                       regexp_replace(block, '\r?\n([ \t])', '\1', 'g'), '\r?\n'
                   )
                   IF regexp_matches(line, '^[!-9;-~]+:')
               ] AS headers
        FROM mail
    )
"""

_ADDRESS_CTES = r"""
    address_values AS (
        SELECT filename, [h.value FOR h IN headers IF h.name = 'from'] AS authors,
               if(authors = [], [h.value FOR h IN headers IF h.name = 'sender'], authors)
                   AS senders,
               flatten([
                   [h.value FOR h IN headers IF h.name = wanted]
                   FOR wanted IN ['to', 'cc', 'bcc', 'newsgroups']
               ]) AS listed
        FROM unfolded
    ),
    address_pieces AS (
        SELECT filename,
               [
                   [
                       trim(piece, ' ' || chr(9))
                       FOR piece IN flatten(
                           [regexp_extract_all(v, '(?:[^,"]|"[^"]*(?:"|$))+') FOR v IN written]
                       )
                       IF regexp_matches(piece, '[^ \t]')
                   ]
                   FOR written IN [senders, listed]
               ] AS pieces
        FROM address_values
    ),
    addresses AS (
        SELECT filename, pieces[1][1] AS author,
               list_filter(pieces[2], lambda piece, i: list_position(pieces[2], piece) = i)
                   AS recipients
        FROM address_pieces
    )
"""

_DATE_CTES = r"""
    date_parts AS (
        SELECT filename,
               regexp_extract(
                   upper([h.value FOR h IN headers IF h.name = 'date'][1]),
                   '^\s*(?:[A-Z]+,\s+)?(\d\d?)\s+([A-Z]{3})\s+(\d{4}|\d\d)\s+(\d\d:\d\d)(:\d\d)?'
                   || '\s+([+-](?:[01]\d|2[0-3])[0-5]\d|UT|GMT|[ECMP][SD]T)'
                   || '(?:\s+\((?:[^()]|\([^()]*\))*\))?\s*$',
                   ['d', 'mon', 'y', 'hm', 's', 'zone']
               ) AS p
        FROM unfolded
    ),
    clocks AS (
        SELECT filename,
               try_strptime(
                   concat(p.d, ' ', p.mon, ' ', if(len(p.y) = 4, '', if(p.y < '50', '20', '19')),
                          p.y, ' ', p.hm, if(p.s = '', ':00', p.s)),
                   '%d %b %Y %H:%M:%S'
               ) AS clock,
               CASE WHEN p.zone IN ('UT', 'GMT') THEN 0
                    WHEN len(p.zone) = 3
                    THEN 60 * (-4 - instr('ECMP', p.zone[1]) + (p.zone[2] = 'D')::INT)
                    WHEN len(p.zone) = 5
                    THEN (p.zone[1] || '1')::INT * (60 * p.zone[2:3]::INT + p.zone[4:5]::INT)
               END AS east
        FROM date_parts
    ),
    dates AS (
        SELECT filename, epoch_ms(clock) - east * 60000 AS sent_ms,
               if(clock IS NULL, NULL, east)::INT AS tz_offset_min, clock::DATE AS sent_day
        FROM clocks
    )
"""

_ENCODED_WORD_PATTERN = r"=\?([^?\s]+)\?([BbQq])\?([^?\s]*)\?="

_SUBJECTS = rf"""
    subject_pieces AS (
        SELECT filename, [h.value FOR h IN headers IF h.name = 'subject'][1] AS written,
               string_split_regex(written, '{_ENCODED_WORD_PATTERN}') AS gaps,
               [string_split(word, '?') FOR word IN regexp_extract_all(written, '{_ENCODED_WORD_PATTERN}')]
                   AS encoded
        FROM unfolded
    ),
    encoded_bytes AS (
        SELECT filename, position, lower(word[2]) AS charset,
               if(lower(word[3]) = 'b', hex(TRY(from_base64(word[4]))), array_to_string([
                   CASE WHEN c = '=' THEN '??' WHEN len(c) = 3 THEN c[2:3]
                        ELSE hex(replace(c, '_', ' ')) END
                   FOR c IN regexp_extract_all(word[4], '=[0-9A-Fa-f][0-9A-Fa-f]|.')
               ], '')) AS digits
        FROM (
            SELECT filename, unnest(encoded) AS word, generate_subscripts(encoded, 1) AS position
            FROM subject_pieces
        )
    ),
    decoded AS (
        SELECT filename,
               list(
                   CASE WHEN '?' IN digits THEN NULL
                        WHEN charset IN ('utf-8', 'us-ascii') THEN TRY(decode(unhex(digits)))
                        WHEN charset = 'iso-8859-1' THEN array_to_string(
                            [chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(digits, '..')],
                            ''
                        )
                   END
                   ORDER BY position
               ) AS texts
        FROM encoded_bytes GROUP BY ALL
    ),
    subjects AS (
        SELECT filename,
               if(list_count(texts) = len(texts), array_to_string(list_transform(
                   gaps,
                   lambda gap, i: concat(
                       if(i BETWEEN 2 AND len(texts) AND regexp_full_match(gap, '\s*'), '', gap),
                       texts[i]
                   )
               ), ''), written) AS title
        FROM subject_pieces LEFT JOIN decoded USING (filename)
    )
"""

HEADERS = f"""
    WITH {_HEADER_CTES}
    SELECT filename, generate_subscripts(headers, 1)::INT AS header_no,
           unnest(headers).name AS header_name, unnest(headers).value AS header_value
    FROM unfolded
"""

SENDERS = f"""
    WITH {_HEADER_CTES}, {_ADDRESS_CTES}
    SELECT filename, coalesce(author, '(no from)') AS sender, author IS NULL AS missing
    FROM addresses
"""

RECIPIENTS = (
    f"WITH {_HEADER_CTES}, {_ADDRESS_CTES} SELECT filename, recipients FROM addresses"
)

SENT_TIMES = f"WITH {_HEADER_CTES}, {_DATE_CTES} FROM dates"

SUBJECTS = f"""
    WITH {_HEADER_CTES}, {_SUBJECTS}
    SELECT filename, coalesce(title, '(no subject)') AS subject, title IS NULL AS missing
    FROM subjects
"""

PARSED_MESSAGES = f"""
    WITH {_HEADER_CTES}, {_ADDRESS_CTES}, {_DATE_CTES}, {_SUBJECTS}
    SELECT filename, coalesce(author, '(no from)') AS sender, recipients, sent_ms, tz_offset_min,
           sent_day, coalesce(title, '(no subject)') AS subject,
           if(title IS NULL, ['Missing subject'], [])
           || if(recipients = [], ['No or empty recipients!'], [])
           || if(author IS NULL, ['No or empty FROM field!'], [])
           || if(sent_ms IS NULL, ['Missing date'], []) AS defects
    FROM addresses JOIN dates USING (filename) JOIN subjects USING (filename)
"""

STRUCTURAL_DEFECTS = rf"""
    WITH {_HEADER_CTES},
    lines AS (
        SELECT filename, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS line_no
        FROM (SELECT filename, string_split_regex(block, '\r?\n') AS pieces FROM mail)
    )
    SELECT filename,
           CASE WHEN regexp_matches(line, '^[ \t]')
                THEN if(line_no = 1, 'leading_continuation', NULL)
                WHEN starts_with(line, 'From ') THEN if(line_no > 1, 'misplaced_envelope', NULL)
                WHEN NOT regexp_matches(line, '^[!-9;-~]+:|^$') THEN 'bad_header_line'
           END AS defect,
           min(line_no)::INT AS first_line
    FROM lines WHERE defect IS NOT NULL GROUP BY ALL
"""
