WITH hits AS (
    SELECT object_id, schema_name,
           [trim(signal) FOR signal IN [
               'SYS_REFCURSOR', '%ROWTYPE', '%TYPE', 'DBMS_', 'BULK COLLECT', 'FORALL', 'PRAGMA',
               'UTL_', 'EXECUTE IMMEDIATE', 'CURSOR ', 'EXCEPTION'
           ] IF contains(upper(code_text), signal)] AS high,
           [signal FOR signal IN [
               'NVL', 'SYSDATE', 'DECODE', 'TO_DATE', 'TO_CHAR', 'TO_NUMBER', 'ROWNUM', 'DUAL',
               '||', 'MERGE', 'SEQUENCE', '.NEXTVAL'
           ] IF contains(upper(code_text), signal)] AS medium
    FROM code_objects
    WHERE db_side = 'source'
)
SELECT object_id,
       CASE WHEN len(high) > 0 THEN 'High' WHEN len(medium) > 0 THEN 'Medium' ELSE 'Low'
       END AS risk,
       len(high)::INTEGER AS high_hits, len(medium)::INTEGER AS medium_hits,
       coalesce(array_to_string(high || medium, ','), '') AS signals
FROM hits
