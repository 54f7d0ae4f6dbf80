WITH $inbox_job
SELECT id_key AS id, name, stem, suffix, slot FROM names JOIN places USING (name)
