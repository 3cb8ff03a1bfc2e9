SELECT label_id, label
FROM match_labels
WHERE label <> 'UNCLEAR'
    AND (labelled_at AT TIME ZONE 'UTC')::DATE
        >= (SELECT (max(labelled_at) AT TIME ZONE 'UTC')::DATE - 6 FROM match_labels)
