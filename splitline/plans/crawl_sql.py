"""DuckDB reference queries for the crawl jobs that do not parse HTML."""

DETAIL_URLS = """
SELECT DISTINCT edition_id, idp,
       list_reduce(
           [replace(part, '{0}', coalesce(event_code, race_year::VARCHAR)) FOR part IN string_split(detail_url, '{1}')],
           lambda head, tail: head || idp || tail) AS url
FROM result_rows JOIN editions USING (edition_id)"""

URL_KEYS = """
WITH fetches AS (
    SELECT 'list' AS page_kind, page_id, url FROM list_pages UNION ALL SELECT 'detail', page_id, url FROM detail_pages),
located AS (SELECT *, if(contains(url, 'idp='), url[strpos(url, 'idp=') + 4:], NULL) AS after_idp FROM fetches)
SELECT page_kind, page_id,
       if(strpos(url, '&num') > 1, url[strpos(url, '&num') - 1], NULL) AS gender,
       if(strpos(after_idp, '&') > 1, split_part(after_idp, '&', 1), NULL) AS idp,
       nullif(regexp_extract(url, '/([0-9]{4})/', 1), '')::INT AS url_year
FROM located"""
