-- Every tagged name's main tag under both separator settings.
SELECT artist, separators,
       list_filter(
           list_transform(
               regexp_split_to_array(lower(regexp_replace(t.genres, '\[\d+\]', '', 'g')), '[' || separators || ']'),
               lambda part: regexp_replace(part, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
           ),
           lambda part: part <> ''
       )[1] AS main_genre
FROM (SELECT *, unnest([',;', ',']) AS separators FROM {{tag_lists}}) t
