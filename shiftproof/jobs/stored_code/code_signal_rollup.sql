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
),
signals (schema_name, signal_name, severity) AS (
    SELECT schema_name, unnest(high), 'High' FROM hits
    UNION ALL
    SELECT schema_name, unnest(medium), 'Medium' FROM hits
),
sizes AS (SELECT schema_name, count(*) AS objects FROM hits GROUP BY schema_name)
SELECT schema_name, signal_name, severity, count(*) AS object_count,
       count(*) / objects AS object_share
FROM signals JOIN sizes USING (schema_name)
GROUP BY schema_name, signal_name, severity, objects
