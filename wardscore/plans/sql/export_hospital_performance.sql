SELECT * EXCLUDE (leverage) FROM $labelled_hospitals
