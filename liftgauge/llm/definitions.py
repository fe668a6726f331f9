"""Reference implementations in plain DuckDB SQL for the corpus jobs that can be expressed in SQL.

These queries are independent of the jobs' algorithms and are not designed to scale. Tests compare job output to them.
"""

URL_VERDICTS_SQL = r"""
with rules(verdict, host, path) as (
    values ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
),
addresses as (
    select
        row_number() over () as row_no, page_id, url,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path
    from pages
)
select page_id, a.host, a.path, r.host || r.path as rule, coalesce(verdict, 'allow') as verdict, url
from addresses a left join rules r on ends_with('.' || a.host, '.' || r.host) and starts_with(a.path, r.path)
qualify row_number() over (partition by row_no order by length(r.host || r.path) desc) = 1
"""

EXACT_DUPLICATES_SQL = r"""
select
    doc_id,
    first_value(doc_id) over best_first as keep_id,
    count(*) over (partition by content) as group_size,
    row_number() over best_first = 1 as kept,
    sha256(content) as text_sha256
from (select doc_id, text, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') as content from documents)
window best_first as (partition by content order by length(coalesce(text, '')) desc, doc_id nulls last)
"""

UNIGRAM_SCORES_SQL = r"""
with tokens as materialized (
    select
        row_no, doc_id,
        -- A blank is no word, so it can stand for the end token.
        unnest(list_append(regexp_extract_all(translate(coalesce(text, ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'), ' ')) as token,
        -- DuckDB has no CRC-32, so it is worked out bit by bit over the digits of the id.
        coalesce(xor(4294967295, list_reduce(
            flatten([[(ascii(digit)::bigint >> bit) & 1 for bit in range(8)] for digit in split(doc_id::text, '')]),
            lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384), 4294967295)) % 10 = 0, false) as held_out
    from (select doc_id, text, row_number() over () as row_no from documents)
),
counts as (select token, count(*) as uses from tokens where not held_out group by token)
select
    doc_id, held_out,
    count(*) as n_tokens,
    count(uses) as n_known,
    (select coalesce(sum(uses), 0)::bigint from counts) as train_tokens,
    sum(log10((coalesce(uses, 0) + 0.1::double)
        / (select coalesce(sum(uses), 0) + 0.1::double * (count(*) + 1) from counts))) as base_score
from tokens left join counts using (token)
group by row_no, doc_id, held_out
"""

BENCHMARK_CONTAMINATION_SQL = r"""
with texts as materialized (
    select
        row_number() over () as row_no, is_item, id,
        regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as words
    from (
        select false as is_item, doc_id as id, text from documents union all select true, item_id, text from benchmark
    )
),
windows as (
    select id as item_id, size, array_to_string(words[start : start + size - 1], ' ') as passage
    from (
        select id, words, least(len(words), 13) as size, unnest(range(1, greatest(len(words) - 11, 2))) as start
        from texts where is_item and len(words) > 0
    )
),
passages as (
    select row_no, start, size, array_to_string(words[start : start + size - 1], ' ') as passage
    from (
        select *, unnest(range(1, len(words) - size + 2)) as start
        from (select *, unnest((select list(distinct size) from windows)) as size from texts where not is_item)
    )
),
hits as (
    select
        row_no, count(distinct position) as n_hit, count(distinct item_id) as n_items,
        string_agg(distinct item_id::text, ',' order by item_id::text) as items
    from (select *, unnest(range(start, start + size)) as position from passages join windows using (size, passage))
    group by row_no
)
select
    id as doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(n_items, 0) as n_items,
    sha256(coalesce(items, '')) as items_sha256, coalesce(20 * hits.n_hit >= len(words), false) as contaminated
from texts left join hits using (row_no)
where not is_item
"""

LINE_DUPLICATES_SQL = r"""
with lines as materialized (
    select
        row_no, doc_id, line_no, line,
        translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as key
    from (
        select row_no, doc_id, unnest(parts) as line, unnest(range(len(parts))) as line_no
        from (select row_number() over () as row_no, doc_id, split(coalesce(text, ''), chr(10)) as parts from documents)
    )
),
common as (
    select key, max(doc_id) as last_id from lines
    where length(key) >= 40 group by key having count(distinct row_no) >= 5
)
select
    doc_id, count(*) as n_lines, count(*) filter (is_dropped) as n_dropped,
    sha256(coalesce(string_agg(line, chr(10) order by line_no) filter (not is_dropped), '')) as kept_sha256
from (
    select lines.*, common.key is not null and doc_id is distinct from last_id as is_dropped
    from lines left join common on lines.key = common.key
)
group by row_no, doc_id
"""

SOURCE_DIVERGENCE_SQL = r"""
with texts as materialized (
    select row_number() over () as row_no, coalesce(lang, '') as lang, coalesce(source, '') as source, text
    from documents
),
uses as materialized (
    select
        row_no, lang, source,
        unnest(regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from texts
),
kept as (select lang, term, count(*) as lang_count from uses group by all having count(distinct row_no) >= 10),
groups as (select distinct lang, source from texts),
frequencies as materialized (
    select
        lang, source, term, coalesce(n, 0) as n,
        1 + 1000000000::hugeint * (coalesce(n, 0) + 2) // sum(coalesce(n, 0) + 2) over own_group as p,
        1 + 1000000000::hugeint * (lang_count + 2) // sum(lang_count + 2) over own_group as q
    from groups join kept using (lang)
        left join (select lang, source, term, count(*) as n from uses group by all) using (lang, source, term)
    window own_group as (partition by lang, source)
),
findings as (
    select
        g.lang, g.source, 'pair' as part, h.source as item,
        coalesce(sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)), 0) as value
    from groups g join groups h on g.lang = h.lang and g.source <> h.source
        left join frequencies a on a.lang = g.lang and a.source = g.source
        left join frequencies b on b.lang = h.lang and b.source = h.source and b.term = a.term
    group by all
    union all
    select lang, source, 'term', term, (p - q) * (p - q) // (p + q) from frequencies where n > 0 and p > q
)
select
    lang, source, part, item, value::bigint as value,
    (row_number() over (partition by lang, source, part order by value desc, item))::int as rank
from findings
qualify part = 'pair' or rank <= 10
"""
