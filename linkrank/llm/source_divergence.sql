-- How much the sources of a language differ, and the terms each source favours.
with words as (
    select doc_id, coalesce(lang, '') as lang, coalesce(source, '') as source,
           unnest(regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                     '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from documents
),
terms as (select lang, term, count(*) as n from words group by lang, term having count(distinct doc_id) >= 30),
groups as (select distinct coalesce(lang, '') as lang, coalesce(source, '') as source from documents),
counts as (select lang, source, term, count(*) as n from words group by all),
cells as (
    select g.lang, g.source, t.term, coalesce(c.n, 0) as n, t.n as lang_n
    from groups g join terms t using (lang) left join counts c using (lang, source, term)
),
rates as (
    select lang, source, term, n,
           1 + (1000000000::hugeint * (n + 5)) // (sum(n) over (partition by lang, source) + 5 * count(*) over (partition by lang, source)) as p,
           1 + (1000000000::hugeint * (lang_n + 5)) // (sum(lang_n) over (partition by lang, source) + 5 * count(*) over (partition by lang, source)) as q
    from cells
),
differences as (
    select a.lang, a.source, b.source as item, sum(abs(a.p - b.p)) as value
    from rates a join rates b on a.lang = b.lang and a.term = b.term and a.source <> b.source group by all
),
found as (
    select a.lang, a.source, 'pair' as part, b.source as item, coalesce(d.value, 0) as value
    from groups a join groups b on a.lang = b.lang and a.source <> b.source
    left join differences d on d.lang = a.lang and d.source = a.source and d.item = b.source
    union all
    select lang, source, 'term', term, p - q from rates where n > 0 and p > q
),
ranked as (select *, row_number() over (partition by lang, source, part order by value desc, item) as rank from found)
select lang, source, part, item, value::bigint as value, rank::int as rank from ranked where part = 'pair' or rank <= 50
