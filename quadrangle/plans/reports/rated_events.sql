SELECT event_id AS Event_id, title AS EventName, organizer_id, name AS OrganizerName,
       trunc(avg(rating))::INT AS AverageRating, count(*)::INT AS TotalFeedbacks
FROM feedback JOIN campus_event USING (event_id) JOIN organizer USING (organizer_id)
GROUP BY ALL
