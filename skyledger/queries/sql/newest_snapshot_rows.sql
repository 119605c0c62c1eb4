-- uses: build_snapshot
SELECT * FROM build_snapshot ORDER BY id DESC LIMIT 3024
