-- uses: panel
SELECT DISTINCT store FROM panel WHERE open = 1
